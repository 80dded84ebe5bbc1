"""Topics from the topic database's document export, one JSON text per document.

An id is a string or ``{"$oid": "..."}``, a count a whole number or
``{"$numberLong": "..."}``.  Parsing is strict and stays in Spark's own JSON
functions: a document that breaks the form is set aside with a reason, never
half read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasteprint.sources.sinks import replace_table

FIELDS = ("tag_name", "type", "category", "parent_id", "published_count")


def _kind(field: str) -> Column:
    """The JSON type of a field: null if it is absent, ``VOID`` if its value is null."""
    return F.schema_of_variant(F.try_variant_get("json", f"$.{field}", "variant"))


def _text(field: str) -> Column:
    return F.when(_kind(field) == "STRING", F.try_variant_get("json", f"$.{field}", "string"))


def _id(field: str) -> Column:
    wrapped = F.when(_kind(field) == "OBJECT<`$oid`: STRING>", F.try_variant_get("json", f'$.{field}["$oid"]', "string"))
    return F.coalesce(_text(field), wrapped)


def _count(field: str) -> Column:
    number = F.when(_kind(field).rlike(r"^(BIGINT|DECIMAL\(\d+,0\))$"), F.try_variant_get("json", f"$.{field}", "bigint"))
    digits = F.when(
        _kind(field) == "OBJECT<`$numberLong`: STRING>", F.try_variant_get("json", f'$.{field}["$numberLong"]', "string")
    )
    return F.coalesce(number, F.when(digits.rlike("^[0-9]+$"), digits.try_cast("bigint")))


def _absent(field: str) -> Column:
    return F.coalesce(_kind(field) == "VOID", F.lit(True))


def parsed_topics(documents: DataFrame) -> DataFrame:
    """``documents(line, document)`` with the topic's fields and ``reason``, null for good documents.

    Reasons: ``not_json`` (null, empty or cut-off texts too), ``bad_id``,
    ``bad_name``, ``bad_type``, ``bad_category``, ``bad_parent``, ``bad_count``.
    """
    whole = F.when(F.col("document").rlike(r"^\s*\{[\s\S]*\}\s*$"), F.try_parse_json("document"))
    fields = documents.select("line", "document", whole.alias("json")).select(
        "line",
        "document",
        F.col("json").isNull().alias("broken"),
        _id("_id").alias("tag_id"),
        _text("name").alias("tag_name"),
        _text("type").alias("type"),
        _text("category").alias("category"),
        _id("parent_id").alias("parent_id"),
        _count("published_count").alias("published_count"),
        *[_absent(f).alias(f"no_{f}") for f in ("category", "parent_id", "published_count")],
    )
    reason = (
        F.when(F.col("broken"), "not_json")
        .when(F.col("tag_id").isNull(), "bad_id")
        .when(F.col("tag_name").isNull(), "bad_name")
        .when(F.col("type").isNull(), "bad_type")
        .when(F.col("category").isNull() & ~F.col("no_category"), "bad_category")
        .when(F.col("parent_id").isNull() & ~F.col("no_parent_id"), "bad_parent")
        .when(F.col("published_count").isNull() & ~F.col("no_published_count"), "bad_count")
    )
    return fields.select("line", "document", "tag_id", *FIELDS, reason.alias("reason"))


def latest_topics(documents: DataFrame) -> DataFrame:
    """The topic dimension that the documents state: each id's good document with the highest line."""
    good = parsed_topics(documents).where("reason IS NULL")
    last = good.groupBy("tag_id").agg(F.max_by(F.struct(*FIELDS), "line").alias("last"))
    return last.select("tag_id", "last.*")


def topic_changes(topics: DataFrame, documents: DataFrame) -> DataFrame:
    """The refreshed dimension with a ``change`` for each topic.

    ``missing``: no good document, so the row of ``topics`` stays; ``added``: not
    in ``topics``; ``changed``: any field differs; else ``same``.
    """
    old = topics.select("tag_id", F.struct(*FIELDS).alias("old"))
    new = latest_topics(documents).select("tag_id", F.struct(*FIELDS).alias("new"))
    both = old.join(new, "tag_id", "full")
    change = (
        F.when(F.col("new").isNull(), "missing")
        .when(F.col("old").isNull(), "added")
        .when(F.col("old").eqNullSafe(F.col("new")), "same")
        .otherwise("changed")
    )
    return both.select("tag_id", F.coalesce("new", "old").alias("kept"), change.alias("change")).select("tag_id", "kept.*", "change")


def refresh_topics(topics: DataFrame, documents: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Write the refreshed dimension to ``table`` and unusable documents to ``quarantine``; returns what was written to ``table``."""
    unusable = parsed_topics(documents).where("reason IS NOT NULL").select("line", "document", "reason")
    replace_table(unusable, quarantine)
    return replace_table(topic_changes(topics, documents), table)
