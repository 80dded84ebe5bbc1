"""Find credentials in texts, and tell them from look-alikes with a random forest (DataFrame operations only).

Any long run of key characters with a digit is a finding, and so is whatever is
assigned to a word that names a credential.  Most are not secrets: checksums, commit ids, serial numbers, placeholders.  A random forest trained on
labelled findings judges each by its length, its changes between kinds of
characters, how much of it common words cover, the path it was found under and
the words beside it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_CHARS = 16
#: A run of key characters; those without a digit are no findings.
VALUE = rf"[A-Za-z0-9+/_\-]{{{LEAST_CHARS},}}={{0,2}}"
#: Whole words looked at on either side.
BESIDE = 3
TREES, DEPTH, SEED = 40, 8, 17
#: The forest is fitted on this many labelled findings at most, taken by a hash of the value.
MAX_LABELLED = 200_000
#: Words that appear inside identifiers and placeholders, but hardly in random strings.
COMMON = "example test sample dummy placeholder change your user name file data index image version report item list page value default build release content module class number first order".split()
#: Words that name a credential, or something that only looks like one.
TELLING = {
    "credential": r"pass(word|wd|phrase)?|pwd|secret|token|api|auth\w*|bearer|private|credential\w*|access",
    "key": r"key|signature|session",
    "digest": r"sha\d*|md5|checksum|digest|hash|commit|revision|integrity|etag",
    "serial": r"uuid|guid|isbn|id|serial|card|account|phone|order|invoice|tracking|build|version",
}


_END = r"\n\r\u0085\u2028\u2029"
#: What is assigned to a credential word: all between quotes on one line, or up to white space.  Quoted text is taken whole,
#: without steps to go back to, so its length doesn't matter.
ASSIGNED = (
    rf"(?i)((?<![a-z])(?:{TELLING['credential'].replace('(', '(?:')}|key)[\w.\-]*[\"']?\s*(?::=|=>|[=:])\s*(?:(?:bearer|basic)\s+)?)"
    rf"(?:(\")([^\"{_END}]++)\"|(')([^'{_END}]++)'|([^\s\"'][^\s\"',;]*+))"
)
#: Noncharacters put around assigned values while a text is cut into words.
OPEN, CLOSE = "\ufdd0", "\ufdd1"


def find_candidates(documents: DataFrame, path: str = "source") -> DataFrame:
    """``(doc_id, path, word, before, value, after)``: every finding, with its place among the text's words."""
    marked = F.regexp_replace(F.translate("text", OPEN + CLOSE, ""), ASSIGNED, f"$1$2$4{OPEN}$3$5$6{CLOSE}$2$4")
    words = documents.select("doc_id", F.col(path).cast("string").alias("path"), F.split(marked, r"\s+", -1).alias("words"))
    hits = F.filter(
        F.transform("words", lambda w, i: F.when((F.length(w) >= LEAST_CHARS) | w.contains(OPEN), F.struct(i.alias("at"), w.alias("w")))),
        lambda x: x.isNotNull() & (x["w"].rlike(r"\d") | x["w"].contains(OPEN)),
    )
    found = words.select("*", F.explode(hits).alias("hit"))
    # A quoted value may go on over several words.
    whole = F.array_join(F.slice("words", F.col("hit.at") + 1, F.size("words")), " ")
    open_end = F.length(F.substring_index("hit.w", OPEN, -1)) == F.length(F.substring_index(F.substring_index("hit.w", OPEN, -1), CLOSE, 1))
    own = F.when(F.col("hit.w").contains(OPEN) & open_end, F.concat(F.substring_index(whole, CLOSE, 1), F.lit(CLOSE))).otherwise(F.col("hit.w"))
    found = found.withColumn("own", own).select("*", F.explode(_values(F.col("own"))).alias("value"))
    at, plain = F.col("hit.at"), F.translate("own", OPEN + CLOSE, "")
    earlier = F.slice("words", F.greatest(at - BESIDE + 1, F.lit(1)), F.least(at, F.lit(BESIDE)))
    before = F.left(plain, F.position(F.col("value"), plain) - 1)
    later = at + 1 + F.size(F.split("own", " ", -1))
    return found.select(
        "doc_id",
        "path",
        at.alias("word"),
        F.translate(F.concat_ws(" ", earlier, before), OPEN + CLOSE, "").alias("before"),
        "value",
        F.translate(F.array_join(F.slice("words", later, F.lit(BESIDE)), " "), OPEN + CLOSE, "").alias("after"),
    )


def _values(word: Column) -> Column:
    """Assigned values, and long runs with a digit outside them."""
    assigned = F.regexp_extract_all(word, F.lit(f"{OPEN}([^{CLOSE}]+){CLOSE}"), F.lit(1))
    runs = F.regexp_extract_all(F.regexp_replace(word, f"{OPEN}[^{CLOSE}]+{CLOSE}", " "), F.lit(VALUE), F.lit(0))
    return F.array_distinct(F.concat(assigned, F.filter(runs, lambda run: run.rlike(r"\d"))))


def features(findings: DataFrame) -> tuple[DataFrame, list[str]]:
    """``findings`` with the numbers that the forest judges by, and their names."""
    value, length = F.col("value"), F.length("value")
    changes = F.regexp_count(value, F.lit(r"(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=\d)\D|(?<=[^A-Za-z\d])[A-Za-z\d]"))
    covered = length - F.length(F.regexp_replace(F.lower(value), "|".join(COMMON), ""))
    made = {
        "length": length,
        "changes": changes / length,
        "odd_pairs": F.regexp_count(F.lower(value), F.lit(r"[b-df-hj-np-tv-xz]{3}|\d[a-z]\d|[a-z]\d[a-z]")) / length,
        "repeats": F.regexp_count(value, F.lit(r"(.)\1")) / length,
        "digits": F.regexp_count(value, F.lit(r"\d")) / length,
        "upper": F.regexp_count(value, F.lit("[A-Z]")) / length,
        "hex": value.rlike("^[0-9a-fA-F]+$").cast("double"),
        "marks": F.regexp_count(value, F.lit(r"[+/_\-=]")) / length,
        "covered": covered / length,
        "test_path": F.lower(F.coalesce("path", F.lit(""))).rlike(r"test|example|sample|docs?\b|fixture|lock").cast("double"),
        "assigned": F.col("before").rlike(r"[=:]\s*[\"']?$").cast("double"),
    }
    for name, words in TELLING.items():
        for side in ("before", "after"):
            text = F.lower(F.coalesce(side, F.lit("")))
            made[f"{name}_{side}"] = text.rlike(rf"(?<![a-z])({words})(?![a-z])").cast("double")
    return findings.withColumn("traits", F.struct(*[c.cast("double").alias(n) for n, c in made.items()])), list(made)


def fit_forest(labelled: DataFrame) -> PipelineModel:
    """Train on ``(path, before, value, after, is_secret)``; rows without a value or a label are left out."""
    labelled = labelled.where("value IS NOT NULL AND is_secret IS NOT NULL")
    share = min(1.0, MAX_LABELLED / max(1, labelled.count()))
    labelled = labelled.where(F.pmod(F.xxhash64("value"), F.lit(1_000_000)) < share * 1_000_000)
    rows, names = features(labelled.withColumn("label", F.col("is_secret").cast("double")))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, featuresCol="vector")
    assembler = VectorAssembler(inputCols=names, outputCol="vector")
    rows = assembler.transform(rows.select("label", "traits.*"))
    return PipelineModel([assembler, forest.fit(rows)])


def scan_secrets(documents: DataFrame, labelled: DataFrame, path: str = "source") -> DataFrame:
    """``(doc_id, path, word, shown, value_sha256, score, is_secret)``, one row for each finding.

    ``word`` is the finding's place in the text, ``shown`` its first four
    characters, ``score`` the forest's share of votes for a secret; half of them
    make it one.  Findings are kept whatever their score.  Null and empty texts
    have none; repeated documents repeat theirs.
    """
    rows, names = features(find_candidates(documents, path))
    judged = fit_forest(labelled).transform(rows.select("doc_id", "path", "word", "value", "traits.*"))
    score = vector_to_array("probability")[1]
    return judged.select(
        "doc_id",
        "path",
        "word",
        F.left("value", F.lit(4)).alias("shown"),
        F.sha2("value", 256).alias("value_sha256"),
        score.alias("score"),
        (score >= 0.5).alias("is_secret"),
    )
