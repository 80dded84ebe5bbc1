"""The three profile models as one lazily built plan.

``ProfileJob`` reads the inputs once and exposes every intermediate table
(bridge, interactions, frequencies, scores, picks) as a DataFrame, so the
models and the monitoring queries share one definition.  Nothing is
computed until an action runs.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tasteprint.config import (
    DEFAULT_ALS,
    DEFAULT_AS_OF,
    DEFAULT_PROFILE,
    MODEL_ALS,
    MODEL_RECENCY,
    MODEL_TFIDF,
    AlsConfig,
    ProfileConfig,
)
from tasteprint.operators import blend, factor, interactions, tfidf
from tasteprint import schemas
from tasteprint.operators.catalog import Bridge, fit_idf, tag_vocabulary_index, tag_weights
from tasteprint.sources.catalog import read_catalog
from tasteprint.sources.history import as_date, read_history_window
from tasteprint.sources.documents import latest_topics
from tasteprint.sources.topics import read_idf, read_positional_idf, read_topics


@dataclass(frozen=True)
class TablePaths:
    """Where the inputs of one run live."""

    history: str
    movies: str
    tv: str
    topics: str
    idf: str | None = None
    #: ``table`` for topic rows, ``documents`` for the topic database's JSON export, or any Spark data source.
    topics_format: str = "table"
    topics_options: dict[str, str] = field(default_factory=dict)
    #: ``table`` for ``(tag, idf)`` rows, ``vector`` for a NumPy file with one weight for each published tag.
    idf_format: str = "table"

    @classmethod
    def in_folder(cls, folder: str) -> TablePaths:
        """Tables stored as ``<folder>/<name>.parquet``."""
        f = folder.rstrip("/")
        return cls(
            history=f"{f}/watch_history.parquet",
            movies=f"{f}/movie_catalog.parquet",
            tv=f"{f}/tv_catalog.parquet",
            topics=f"{f}/topics.parquet",
            idf=f"{f}/idf_weights.parquet",
        )


class ProfileJob:
    """All tables of one daily run, built lazily from the inputs."""

    #: Tables that are persisted once computed.
    KEPT = (
        "interactions",
        "qualifying_interactions",
        "active",
        "eligible",
        "frequencies",
        "leading_topics",
        "tfidf_picks",
        "recency_picks",
        "item_tag_weights",
        "item_person_weights",
        "qualifying_items",
        "item_topics",
    )

    #: Tables made from the catalog and the topics alone, the same for every day.
    OF_CATALOG = ("catalog", "topics", "bridge", "item_tag_weights", "item_person_weights", "qualifying_items", "item_topics")

    def __init__(
        self,
        spark: SparkSession,
        paths: TablePaths,
        as_of: str | dt.date = DEFAULT_AS_OF,
        cfg: ProfileConfig = DEFAULT_PROFILE,
        als_cfg: AlsConfig = DEFAULT_ALS,
        persist: bool = True,
    ) -> None:
        self.spark = spark
        self.persist = persist
        self.paths = paths
        self.as_of = as_date(as_of)
        self.cfg = cfg
        self.als_cfg = als_cfg

    # ------------------------------------------------------------ inputs
    @cached_property
    def history_metrics(self) -> Observation:
        """Row count of the history window, gathered while the interactions are built."""
        # Metric names must be unique within a plan that combines several runs.
        return Observation(f"history_window_{uuid.uuid4().hex[:8]}")

    @cached_property
    def history(self) -> DataFrame:
        """The long window of history rows (fails clearly when it is empty)."""
        rows = read_history_window(self.spark, self.paths.history, self.as_of, self.cfg.long_days)
        return rows.observe(self.history_metrics, F.count(F.lit(1)).alias("history_rows"))

    def history_rows(self) -> int:
        """Rows in the window, read from the observation of the interaction build.

        Materialises the (persisted) interaction table if no action has run
        yet, so the history is not scanned a second time just to count it.
        """
        self.interactions.count()
        return int(self.history_metrics.get["history_rows"])

    @cached_property
    def catalog(self) -> DataFrame:
        return read_catalog(self.spark, self.paths.movies, self.paths.tv)

    @cached_property
    def topics(self) -> DataFrame:
        paths = self.paths
        if paths.topics_format == "documents":
            return latest_topics(self.spark.read.schema(schemas.TOPIC_DOCUMENTS).parquet(paths.topics))
        source = "parquet" if paths.topics_format == "table" else paths.topics_format
        return read_topics(self.spark, paths.topics, source, paths.topics_options)

    @cached_property
    def idf(self) -> DataFrame:
        """The day's weights; learnt from the catalog when no table is given."""
        if self.paths.idf and self.paths.idf_format == "vector":
            return read_positional_idf(self.spark, self.paths.idf, tag_vocabulary_index(self.bridge.tags))
        if self.paths.idf:
            return read_idf(self.spark, self.paths.idf)
        return fit_idf(self.catalog, self.cfg.relevant_levels).select("tag", "idf")

    def _keep(self, df: DataFrame) -> DataFrame:
        """Persist a table that several models read (memory, spilling to disk).

        A lost executor only means recomputing the lost blocks from lineage.
        """
        return df.persist(StorageLevel.MEMORY_AND_DISK) if self.persist else df

    @cached_property
    def bridge(self) -> Bridge:
        return Bridge(
            self.catalog,
            self.topics,
            self.cfg.relevant_levels,
            self.cfg.people_per_role,
            self.cfg.min_published,
            self.cfg.require_both,
            self.cfg.tf_mode,
        )

    @cached_property
    def item_tag_weights(self) -> DataFrame:
        """Catalog-sized per-item tag weights, read by both TF-IDF models."""
        return self._keep(self.bridge.item_tag_weights())

    @cached_property
    def item_person_weights(self) -> DataFrame:
        return self._keep(self.bridge.item_person_weights())

    @cached_property
    def qualifying_items(self) -> DataFrame:
        return self._keep(self.bridge.qualifying_items())

    # ------------------------------------------------------------ interactions
    @cached_property
    def interactions(self) -> DataFrame:
        """Distinct pairs of the long window with ``last_day``, shared by every model."""
        return self._keep(interactions.interaction_days(self.history))

    def for_day(self, as_of: str | dt.date, **tables: DataFrame) -> ProfileJob:
        """The same job for another day, sharing this one's catalog tables; ``tables`` replace its others by name."""
        other = ProfileJob(self.spark, self.paths, as_of, self.cfg, self.als_cfg, self.persist)
        other.__dict__.update({name: getattr(self, name) for name in self.OF_CATALOG} | tables)
        return other

    def release_day(self) -> None:
        """Drop the persisted tables that only serve this job's day."""
        self.release(tuple(name for name in self.KEPT if name not in self.OF_CATALOG))

    def release(self, names: tuple[str, ...] = KEPT) -> None:
        """Drop every table this job persisted."""
        for name in names:
            df = self.__dict__.get(name)
            if df is not None:
                df.unpersist()

    def persist_interactions(self) -> None:
        """Cut lineage at the interaction table, reused by all three models.

        A reliable checkpoint in the session's checkpoint folder survives the
        loss of executors, unlike a cache.
        """
        from tasteprint.session import checkpoint_root

        checkpoint_root(self.spark)
        cached = self.interactions
        self.__dict__["interactions"] = cached.checkpoint(eager=True)
        cached.unpersist()

    @cached_property
    def recent_interactions(self) -> DataFrame:
        return self.interactions.where(
            interactions.in_recent("last_day", self.as_of, self.cfg.recent_days)
        )

    @cached_property
    def qualifying_interactions(self) -> DataFrame:
        """The interactions that count for the TF-IDF models; most watched items have no topics."""
        return self._keep(self.interactions.join(self.qualifying_items, "item_id", "left_semi"))

    @cached_property
    def eligible(self) -> DataFrame:
        """Users both TF-IDF models profile, worked out once."""
        return self._keep(
            interactions.eligible_users(
                self.qualifying_interactions,
                self.qualifying_items,
                self.as_of,
                self.cfg.recent_days,
                self.cfg.min_qualifying_items,
            )
        )

    @cached_property
    def active(self) -> DataFrame:
        """Training pairs, read for both id indexes and for the ratings."""
        return self._keep(interactions.active_interactions(self.interactions, self.cfg.min_active_items))

    # ------------------------------------------------------------ TF-IDF
    @cached_property
    def weights(self) -> DataFrame:
        return tag_weights(self.bridge.tags, self.idf)

    @cached_property
    def frequencies(self) -> DataFrame:
        """``(user_id, tag, tf, tf_recent)`` from one pass over the interactions."""
        return self._keep(
            tfidf.tag_frequencies(self.qualifying_interactions, self.item_tag_weights, self.as_of, self.cfg.recent_days)
        )

    @cached_property
    def scores_long(self) -> DataFrame:
        return tfidf.tfidf_scores(self.frequencies, self.weights, "tf")

    @cached_property
    def people_frequency(self) -> DataFrame:
        return tfidf.people_frequency(self.qualifying_interactions, self.item_person_weights)

    @cached_property
    def people_ranking(self) -> DataFrame:
        return tfidf.people_ranking(self.people_frequency)

    @cached_property
    def frequency_metrics(self) -> Observation:
        """Numbers of tag and people frequencies, gathered while the leading topics are built."""
        return Observation(f"frequencies_{uuid.uuid4().hex[:8]}")

    def frequency_rows(self) -> dict[str, int]:
        """Rows of ``frequencies`` (``tags``) and of ``people_frequency`` (``people``), without working these out."""
        self.leading_topics.count()
        return {name: int(n) for name, n in self.frequency_metrics.get.items()}

    @cached_property
    def leading_topics(self) -> DataFrame:
        """The few tags and people of each user that can be picked, kept for both models."""
        cfg = self.cfg
        frequencies = tfidf.topic_frequencies(
            self.qualifying_interactions, self.item_tag_weights, self.item_person_weights, self.as_of, cfg.recent_days
        )
        counts = F.count_if(~F.col("person")).alias("tags"), F.count_if("person").alias("people")
        frequencies = frequencies.observe(self.frequency_metrics, *counts)
        most = max(cfg.tag_picks, cfg.backfill_picks + cfg.recent_picks, cfg.people_picks)
        return self._keep(tfidf.leading_topics(frequencies, self.weights, most))

    def leading(self, ranking: str, name: str = "tag", score: str = "score") -> DataFrame:
        """One ranking of ``leading_topics``, under the column names of the full one."""
        rows = self.leading_topics.where(F.col("ranking") == ranking)
        return rows.select("user_id", F.col("name").alias(name), F.col("score").alias(score), "rank")

    @cached_property
    def tfidf_picks(self) -> DataFrame:
        return self._keep(blend.tfidf_picks(self.leading("tag"), self.leading("person", "person", "pf"), self.eligible, self.cfg))

    @cached_property
    def recency_picks(self) -> DataFrame:
        people = self.leading("person", "person", "pf")
        return self._keep(blend.recency_picks(self.leading("tag"), self.leading("recent"), people, self.eligible, self.cfg))

    def publishable(self, picks: DataFrame, model: str) -> DataFrame:
        """Enrich picks with their topic rows and stamp the model labels."""
        if self.cfg.one_row_per_topic:
            rows = picks.select("user_id", "slot", "tag_name", "tag_score")
        else:
            rows = picks.select("user_id", "tag_name", "tag_score")
        enriched = blend.enrich_topics(rows, self.topics, self.cfg.one_row_per_topic)
        return blend.stamp_output(enriched, model)

    @cached_property
    def tfidf_topics(self) -> DataFrame:
        return self.publishable(self.tfidf_picks, MODEL_TFIDF)

    @cached_property
    def recency_topics(self) -> DataFrame:
        return self.publishable(self.recency_picks, MODEL_RECENCY)

    # ------------------------------------------------------------ ALS
    @cached_property
    def id_index(self) -> DataFrame:
        if self.als_cfg.id_method == "hash":
            return factor.hashed_id_index(self.active)
        return factor.dense_id_index(self.active)

    @cached_property
    def training_ratings(self) -> DataFrame:
        return factor.training_ratings(self.active, self.id_index)

    @cached_property
    def als_model(self):
        return factor.fit_als(self.training_ratings, self.als_cfg)

    @cached_property
    def recommended(self) -> DataFrame:
        """Recommendations under their integer ids."""
        return factor.recommend_items(self.als_model, self.als_cfg.recommendations)

    @cached_property
    def recommendations(self) -> DataFrame:
        return factor.decode_users(factor.decode_items(self.recommended, self.id_index), self.id_index).select(
            "user_id", "item_id", "rating", "rank"
        )

    @cached_property
    def item_topics(self) -> DataFrame:
        return self._keep(self.bridge.item_topics())

    def rollup(self, item_scores: DataFrame, item_topics: DataFrame | None = None) -> DataFrame:
        """Picks of the factor model's back half for any item scores."""
        scores = factor.rollup_scores(item_scores, self.item_topics if item_topics is None else item_topics)
        if self.cfg.collapse_ties:
            scores = factor.collapse_ties(scores, self.cfg.score_decimals)
        return factor.rollup_picks(scores, self.cfg)

    @cached_property
    def als_picks(self) -> DataFrame:
        """Rolled up on integer ids; only the picks are decoded."""
        picks = self.rollup(self.recommended, factor.encode_items(self.item_topics, self.id_index))
        return factor.decode_users(picks, self.id_index).select(*blend.PICK_COLUMNS)

    @cached_property
    def als_topics(self) -> DataFrame:
        return self.publishable(self.als_picks, MODEL_ALS)

    @cached_property
    def standin_scores(self) -> DataFrame:
        days = interactions.pair_day_counts(self.history)
        return factor.standin_item_scores(self.active, days, self.als_cfg.recommendations)

    @cached_property
    def standin_picks(self) -> DataFrame:
        return self.rollup(self.standin_scores)

    @cached_property
    def rollup_topics(self) -> DataFrame:
        return self.publishable(self.standin_picks, MODEL_ALS)

    def model_topics(self, model: str) -> DataFrame:
        return {
            MODEL_TFIDF: lambda: self.tfidf_topics,
            MODEL_RECENCY: lambda: self.recency_topics,
            MODEL_ALS: lambda: self.als_topics,
        }[model]()

