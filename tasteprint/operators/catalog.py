"""Catalog flattening and the item-to-topic bridge.

A catalog row is identified by ``(item_id, kind)``: each snapshot lists an
id once, and an id present in both snapshots is two rows that each count.

For a catalog row r let T(r) be its relevant tag entries whose name is a
published tag (repeats kept) and P(r) the known people among its top-billed
cast.  The row *qualifies* when both are non-empty; it then contributes
|T(r)| x |P(r)| bridge rows, one per (tag entry, person).  The scoring jobs
never materialise that product: they carry per-item weights instead
(``item_tag_weights``, ``item_person_weights``) which give the same sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tasteprint.config import PERSON_TOPIC_TYPES, RELEVANT_LEVELS, TAG_TOPIC_TYPE
from tasteprint.operators.indexing import dense_index

ROW_KEY = ["item_id", "kind"]


# ---------------------------------------------------------------- vocabularies
def published_tags(topics: DataFrame, above: int = 10) -> DataFrame:
    """Distinct names of ``L2-tag`` topics used by more than ``above`` collections.

    ``topics`` may be raw (``name``) or normalised (``tag_name``).
    """
    name = "name" if "name" in topics.columns else "tag_name"
    return (
        topics.where((F.col("type") == TAG_TOPIC_TYPE) & (F.col("published_count") > above))
        .select(F.col(name).alias("name"))
        .where(F.col("name").isNotNull())
        .distinct()
    )


def known_people(topics: DataFrame) -> DataFrame:
    """Distinct names with an ``Actor`` or ``Director`` topic; no count test."""
    name = "name" if "name" in topics.columns else "tag_name"
    return (
        topics.where(F.col("type").isin(*PERSON_TOPIC_TYPES))
        .select(F.col(name).alias("name"))
        .where(F.col("name").isNotNull())
        .distinct()
    )


def tag_vocabulary_index(tags: DataFrame) -> DataFrame:
    """0-based position of each published tag in binary string order, without gaps."""
    return dense_index(tags.select(F.col("name").alias("id"))).select(
        F.col("id").alias("tag"), F.col("idx").alias("position")
    )


# ---------------------------------------------------------------- flattening
def explode_tags(catalog: DataFrame) -> DataFrame:
    """One row per nested tag entry, with its 1-based position in the list."""
    return catalog.select(
        "item_id", "kind", F.posexplode("tags").alias("pos", "entry")
    ).select(
        "item_id",
        "kind",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("entry.tag").alias("tag"),
        F.col("entry.relevance").alias("relevance"),
    )


def relevant_tags(tags: DataFrame, levels: tuple[str, ...] = RELEVANT_LEVELS) -> DataFrame:
    """Tag entries whose label is one of ``levels`` exactly (case and spaces matter)."""
    return tags.where(F.col("relevance").isin(*levels))


def top_billed(n: int = 5) -> F.Column:
    """First ``n`` actors then first ``n`` directors, first occurrence of each kept.

    A null actor or director list makes the whole list null (the item gets
    no people); an empty one does not.
    """
    return F.array_distinct(
        F.concat(F.slice(F.col("actors"), 1, n), F.slice(F.col("directors"), 1, n))
    )


def top_billed_people(catalog: DataFrame, n: int = 5) -> DataFrame:
    return catalog.select("item_id", "kind", top_billed(n).alias("people"))


def item_topic_pairs(
    catalog: DataFrame, levels: tuple[str, ...] = RELEVANT_LEVELS, n: int = 5
) -> DataFrame:
    """Relevant tag entries x top-billed people per catalog row, no allow-list."""
    relevant = F.filter("tags", lambda e: e["relevance"].isin(*levels))
    return (
        catalog.select(
            "item_id", "kind", "title", F.explode(relevant).alias("entry"), top_billed(n).alias("people")
        )
        .select("item_id", "kind", "title", F.col("entry.tag").alias("tag"), F.explode("people").alias("person"))
    )


# ---------------------------------------------------------------- bridge
def bridge_tag_rows(
    catalog: DataFrame, tags: DataFrame, levels: tuple[str, ...] = RELEVANT_LEVELS
) -> DataFrame:
    """One row per relevant tag entry whose name is published: ``(item_id, kind, title, tag)``."""
    relevant = F.filter("tags", lambda e: e["relevance"].isin(*levels))
    rows = catalog.select("item_id", "kind", "title", F.explode(relevant).alias("entry")).select(
        "item_id", "kind", "title", F.col("entry.tag").alias("tag")
    )
    return rows.join(tags.withColumnRenamed("name", "tag"), "tag", "left_semi")


def bridge_person_rows(catalog: DataFrame, people: DataFrame, n: int = 5) -> DataFrame:
    """One row per known person among a catalog row's top-billed people."""
    rows = catalog.select("item_id", "kind", F.explode(top_billed(n)).alias("person"))
    return rows.join(people.withColumnRenamed("name", "person"), "person", "left_semi")


class Bridge:
    """The item-to-topic bridge of one catalog snapshot and topic list.

    Holds the two narrow halves (tag entries and people per catalog row)
    and derives everything the models need from them.
    """

    def __init__(
        self,
        catalog: DataFrame,
        topics: DataFrame,
        levels: tuple[str, ...] = RELEVANT_LEVELS,
        people_per_role: int = 5,
        min_published: int = 10,
        require_both: bool = True,
        tf_mode: str = "bridge",
    ) -> None:
        if tf_mode not in ("bridge", "items"):
            raise ValueError(f"tf_mode must be 'bridge' or 'items', not {tf_mode!r}")
        self.require_both = require_both
        self.tf_mode = tf_mode
        self.tags = published_tags(topics, min_published)
        self.people = known_people(topics)
        self.tag_rows = bridge_tag_rows(catalog, self.tags, levels)
        self.person_rows = bridge_person_rows(catalog, self.people, people_per_role)

    def row_counts(self) -> DataFrame:
        """|T(r)| and |P(r)| for every qualifying catalog row.

        With ``require_both=False`` a row with only tags or only people also
        qualifies, and the missing count is 0.
        """
        n_tags = self.tag_rows.groupBy(*ROW_KEY).agg(F.count(F.lit(1)).alias("n_tags"))
        n_people = self.person_rows.groupBy(*ROW_KEY).agg(F.count(F.lit(1)).alias("n_people"))
        if self.require_both:
            return n_tags.join(n_people, ROW_KEY, "inner")
        return n_tags.join(n_people, ROW_KEY, "full").select(
            *ROW_KEY,
            F.coalesce("n_tags", F.lit(0)).alias("n_tags"),
            F.coalesce("n_people", F.lit(0)).alias("n_people"),
        )

    def pairs(self) -> DataFrame:
        """The bridge itself: one row per (tag entry, person) of each qualifying row."""
        return self.tag_rows.join(self.person_rows, ROW_KEY, "inner").select(
            "item_id", "kind", "title", "tag", "person"
        )

    def item_tag_weights(self) -> DataFrame:
        """Per item and tag, the number of bridge rows: sum over rows of count x |P(r)|.

        In ``items`` mode every (item, tag) weighs 1.  Without
        ``require_both`` a row with no allowed person counts its entries once.
        """
        counts = self.row_counts()
        rows = self.tag_rows.join(counts, ROW_KEY, "inner")
        if self.tf_mode == "items":
            return rows.select("item_id", "tag").distinct().withColumn("weight", F.lit(1).cast("long"))
        return rows.groupBy("item_id", "tag").agg(F.sum(F.greatest("n_people", F.lit(1))).alias("weight"))

    def item_person_weights(self) -> DataFrame:
        """Per item and person, the number of bridge rows: sum over rows of |T(r)|."""
        counts = self.row_counts()
        rows = self.person_rows.join(counts, ROW_KEY, "inner")
        if self.tf_mode == "items":
            return rows.select("item_id", "person").distinct().withColumn("weight", F.lit(1).cast("long"))
        return rows.groupBy("item_id", "person").agg(F.sum(F.greatest("n_tags", F.lit(1))).alias("weight"))

    def qualifying_items(self) -> DataFrame:
        """Distinct item ids with at least one qualifying catalog row."""
        return self.row_counts().select("item_id").distinct()

    def item_topic_sets(self) -> DataFrame:
        """Per item id: smallest title and the sorted distinct bridge tags and people."""
        counts = self.row_counts().select(*ROW_KEY)
        tags = (
            self.tag_rows.join(counts, ROW_KEY, "left_semi")
            .groupBy("item_id")
            .agg(F.min("title").alias("title"), F.array_sort(F.collect_set("tag")).alias("tags"))
        )
        people = (
            self.person_rows.join(counts, ROW_KEY, "left_semi")
            .groupBy("item_id")
            .agg(F.array_sort(F.collect_set("person")).alias("people"))
        )
        return tags.join(people, "item_id", "inner").select("item_id", "title", "tags", "people")

    def item_topics(self) -> DataFrame:
        """``item_topic_sets`` in rows: ``(item_id, kind, name)`` with kind ``tag`` or ``person``."""
        counts = self.row_counts().select(*ROW_KEY)
        tags = self.tag_rows.join(counts, ROW_KEY, "left_semi").select(
            "item_id", F.lit("tag").alias("kind"), F.col("tag").alias("name")
        )
        people = self.person_rows.join(counts, ROW_KEY, "left_semi").select(
            "item_id", F.lit("person").alias("kind"), F.col("person").alias("name")
        )
        return tags.unionByName(people).distinct()


# ---------------------------------------------------------------- weights
def tag_weights(tags: DataFrame, idf: DataFrame) -> DataFrame:
    """Every published tag with its IDF weight; 0.0 when missing or null."""
    return tags.join(idf.withColumnRenamed("tag", "name"), "name", "left").select(
        F.col("name").alias("tag"), F.coalesce(F.col("idf"), F.lit(0.0)).cast("double").alias("idf")
    )


def fit_idf(catalog: DataFrame, levels: tuple[str, ...] = RELEVANT_LEVELS) -> DataFrame:
    """IDF weights learnt from the catalog itself: ``idf = ln(N / df)``.

    N counts distinct item ids over both snapshots; df counts distinct item
    ids with the tag in a relevant entry.  No allow-list applies.
    """
    n_items = catalog.select(F.countDistinct("item_id")).scalar()
    df = (
        relevant_tags(explode_tags(catalog), levels)
        .where(F.col("tag").isNotNull())
        .groupBy("tag")
        .agg(F.countDistinct("item_id").alias("df"))
    )
    return df.select("tag", "df", F.log(n_items / F.col("df")).alias("idf"))
