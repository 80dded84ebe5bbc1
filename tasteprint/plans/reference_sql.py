"""Reference SQL (DuckDB dialect) stating what the jobs compute.

Each constant is one self-contained query over the input tables registered
as views under their own names (``watch_history``, ``movie_catalog``,
``tv_catalog``, ``topics``, ``idf_weights``), for the default day
2026-12-31.  The SQL is written the literal way (tag x person cross
products, counted rows) while the Spark jobs use weights and semi joins, so
agreement between the two is a real check.  The tests compare them.
"""

from __future__ import annotations


def _base(as_of: str = "2026-12-31", suffix: str = "") -> str:
    """Common CTEs for one run day; ``suffix`` keeps two days apart in one query."""
    d = f"DATE '{as_of}'"
    s = suffix
    return f"""
hist{s} AS (SELECT * FROM watch_history WHERE day BETWEEN {d} - INTERVAL 89 DAY AND {d}),
views{s} AS (
  SELECT user_id, day, item_id FROM (
    SELECT user_id, day, unnest(item_ids) AS item_id FROM hist{s} WHERE user_id IS NOT NULL)
  WHERE item_id IS NOT NULL),
inter{s} AS (SELECT user_id, item_id, max(day) AS last_day, count(DISTINCT day) AS n_days
          FROM views{s} GROUP BY 1, 2),
cat{s} AS (
  SELECT item_id, title, 'movie' AS kind, meta.l2_tags AS tags, actors, directors FROM movie_catalog
  UNION ALL
  SELECT item_id, title, 'tv' AS kind, meta.l2_tags AS tags, actors, directors FROM tv_catalog),
tags_ok{s} AS (SELECT DISTINCT name FROM topics
            WHERE type = 'L2-tag' AND published_count > 10 AND name IS NOT NULL),
people_ok{s} AS (SELECT DISTINCT name FROM topics
              WHERE type IN ('Actor', 'Director') AND name IS NOT NULL),
entries{s} AS (SELECT item_id, kind, title, e FROM (SELECT item_id, kind, title, unnest(tags) AS e FROM cat{s})),
rel{s} AS (SELECT item_id, kind, title, e.tag AS tag FROM entries{s}
        WHERE e.relevance IN ('Extremely Relevant', 'Highly Relevant', 'Relevant')),
billed{s} AS (
  SELECT DISTINCT item_id, kind, p AS person FROM (
    SELECT item_id, kind, unnest(list_concat(actors[1:5], directors[1:5])) AS p FROM cat{s}
    WHERE actors IS NOT NULL AND directors IS NOT NULL)),
bridge{s} AS (
  SELECT r.item_id, r.kind, r.title, r.tag, b.person
  FROM rel{s} r JOIN billed{s} b ON r.item_id = b.item_id AND r.kind = b.kind
  WHERE r.tag IN (SELECT name FROM tags_ok{s}) AND b.person IN (SELECT name FROM people_ok{s})),
weights{s} AS (SELECT t.name AS tag, coalesce(i.idf, 0.0) AS idf
            FROM tags_ok{s} t LEFT JOIN idf_weights i ON i.tag = t.name),
wt{s} AS (SELECT i.user_id, i.item_id, i.last_day, b.tag, b.person
       FROM inter{s} i JOIN bridge{s} b ON i.item_id = b.item_id),
tf{s} AS (SELECT user_id, tag, count(*) AS tf,
              count(*) FILTER (WHERE last_day >= {d} - INTERVAL 14 DAY) AS tf15
       FROM wt{s} GROUP BY 1, 2),
s90{s} AS (SELECT user_id, tag, tf, tf * w.idf AS score,
              row_number() OVER (PARTITION BY user_id ORDER BY tf * w.idf DESC, tag) AS rank
        FROM tf{s} JOIN weights{s} w USING (tag)),
s15{s} AS (SELECT user_id, tag, tf15 AS tf, tf15 * w.idf AS score,
              row_number() OVER (PARTITION BY user_id ORDER BY tf15 * w.idf DESC, tag) AS rank
        FROM tf{s} JOIN weights{s} w USING (tag) WHERE tf15 > 0),
pf{s} AS (SELECT user_id, person, count(*) AS pf FROM wt{s} GROUP BY 1, 2),
pr{s} AS (SELECT user_id, person, pf,
             row_number() OVER (PARTITION BY user_id ORDER BY pf DESC, person) AS rank FROM pf{s}),
qual{s} AS (SELECT DISTINCT item_id FROM bridge{s}),
elig{s} AS (SELECT user_id, count(*) AS n_qualifying,
               count(*) FILTER (WHERE last_day >= {d} - INTERVAL 14 DAY) AS n_recent
         FROM inter{s} WHERE item_id IN (SELECT item_id FROM qual{s})
         GROUP BY 1 HAVING count(*) >= 2),
tpicks{s} AS (
  SELECT user_id, 'tag' AS slot, rank, tag AS tag_name, round(score, 4) AS tag_score
  FROM s90{s} WHERE rank <= 8 AND user_id IN (SELECT user_id FROM elig{s})
  UNION ALL
  SELECT user_id, 'person', rank, person, 1.0
  FROM pr{s} WHERE rank <= 2 AND user_id IN (SELECT user_id FROM elig{s})),
rusers{s} AS (SELECT user_id FROM elig{s} WHERE n_recent >= 1),
recent{s} AS (SELECT * FROM s15{s} WHERE rank <= 3 AND user_id IN (SELECT user_id FROM rusers{s})),
back{s} AS (
  SELECT user_id, tag, score,
         row_number() OVER (PARTITION BY user_id ORDER BY score DESC, tag) AS rank
  FROM s90{s} s
  WHERE user_id IN (SELECT user_id FROM rusers{s})
    AND NOT EXISTS (SELECT 1 FROM recent{s} r WHERE r.user_id = s.user_id AND r.tag = s.tag)),
rpicks{s} AS (
  SELECT user_id, 'recent' AS slot, rank, tag AS tag_name, round(score, 4) AS tag_score FROM recent{s}
  UNION ALL
  SELECT user_id, 'backfill', rank, tag, round(score, 4) FROM back{s} WHERE rank <= 5
  UNION ALL
  SELECT user_id, 'person', rank, person, CAST(pf AS DOUBLE)
  FROM pr{s} WHERE rank <= 2 AND user_id IN (SELECT user_id FROM rusers{s})),
active{s} AS (SELECT * FROM inter{s}
           WHERE user_id IN (SELECT user_id FROM inter{s} GROUP BY 1 HAVING count(*) >= 3)),
standin{s} AS (
  SELECT user_id, item_id, CAST(n_days AS DOUBLE) AS rating,
         row_number() OVER (PARTITION BY user_id ORDER BY n_days DESC, item_id) AS rank
  FROM active{s}),
itopics{s} AS (
  SELECT DISTINCT item_id, 'tag' AS kind, tag AS name FROM bridge{s}
  UNION ALL
  SELECT DISTINCT item_id, 'person' AS kind, person AS name FROM bridge{s}),
rsc{s} AS (SELECT user_id, kind, name, sum(rating) AS score
        FROM standin{s} JOIN itopics{s} USING (item_id) WHERE rank <= 100 GROUP BY 1, 2, 3),
coll{s} AS (SELECT user_id, kind, min(name) AS name, score FROM rsc{s} GROUP BY user_id, kind, score),
rk{s} AS (SELECT *, row_number() OVER (PARTITION BY user_id, kind ORDER BY score DESC, name) AS rank
       FROM coll{s}),
kept{s} AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, name) AS overall
         FROM rk{s} WHERE (kind = 'tag' AND rank <= 8) OR (kind = 'person' AND rank <= 2)),
apicks{s} AS (SELECT user_id, kind AS slot, rank, name AS tag_name, round(score, 4) AS tag_score
           FROM kept{s} WHERE overall <= 10)"""


def _with(body: str, *extra: str) -> str:
    ctes = ",\n".join([_base().strip()] + [e.strip() for e in extra])
    return f"WITH\n{ctes}\n{body.strip()}\n"


def _enriched(picks: str, model: str) -> str:
    return f"""
SELECT CAST(t.topic_id AS VARCHAR) AS tag_id, p.user_id, p.tag_name, p.tag_score,
       t.type, t.category, CAST(t.parent_id AS VARCHAR) AS parent_id,
       '{model}' AS model, 'v1' AS version
FROM {picks} p LEFT JOIN topics t ON t.name = p.tag_name"""


READ_HISTORY_WINDOW_SQL = _with("SELECT user_id, day, item_ids, ingested_at, platform FROM hist")
READ_CATALOG_SQL = _with("SELECT item_id, title, kind, tags, actors, directors FROM cat")
READ_TOPICS_SQL = """
SELECT CAST(topic_id AS VARCHAR) AS tag_id, name AS tag_name, type, category,
       CAST(parent_id AS VARCHAR) AS parent_id, published_count FROM topics
"""
PUBLISHED_TAGS_SQL = _with("SELECT name FROM tags_ok")
KNOWN_PEOPLE_SQL = _with("SELECT name FROM people_ok")
TAG_WEIGHTS_SQL = _with("SELECT tag, idf FROM weights")
EXPLODE_TAGS_SQL = _with(
    """
SELECT item_id, kind, CAST(pos AS INTEGER) AS position, e.tag AS tag, e.relevance AS relevance FROM (
  SELECT item_id, kind, unnest(tags) AS e, unnest(range(1, len(tags) + 1)) AS pos FROM cat
  WHERE tags IS NOT NULL AND len(tags) > 0)"""
)
RELEVANT_TAGS_SQL = EXPLODE_TAGS_SQL.replace(
    "WHERE tags IS NOT NULL AND len(tags) > 0)",
    "WHERE tags IS NOT NULL AND len(tags) > 0)\nWHERE e.relevance IN ('Extremely Relevant', 'Highly Relevant', 'Relevant')",
)
ITEM_TOPIC_PAIRS_SQL = _with(
    """
SELECT r.item_id, r.kind, r.title, r.tag, b.person
FROM rel r JOIN (
  SELECT DISTINCT item_id, kind, p AS person, FROM (
    SELECT item_id, kind, unnest(list_concat(actors[1:5], directors[1:5])) AS p FROM cat
    WHERE actors IS NOT NULL AND directors IS NOT NULL)) b
ON r.item_id = b.item_id AND r.kind = b.kind"""
)
ITEM_TOPIC_BRIDGE_SQL = _with("SELECT item_id, kind, title, tag, person FROM bridge")
TAG_VOCABULARY_INDEX_SQL = _with(
    "SELECT name AS tag, CAST(row_number() OVER (ORDER BY name) - 1 AS INTEGER) AS position FROM tags_ok"
)
READ_IDF_SQL = _with(
    """
SELECT v.day, t.tag,
       CASE WHEN isnan(v.weights[t.place]) THEN 0.0 ELSE coalesce(v.weights[t.place], 0.0) END AS idf
FROM idf_vectors v, (SELECT name AS tag, row_number() OVER (ORDER BY name) AS place FROM tags_ok) t
WHERE v.weights IS NOT NULL"""
)
SERVING_PROFILES_SQL = _with(
    """
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY place, rank) AS INTEGER) AS position,
       source, tag_name
FROM served""",
    """
popular AS (
  SELECT slot, tag_name, row_number() OVER (PARTITION BY slot ORDER BY count(*) DESC, tag_name) AS rank
  FROM tpicks GROUP BY slot, tag_name)""",
    """
served AS (
  SELECT user_id, 'Recency TF-IDF' AS source, tag_name, rank,
         CASE slot WHEN 'recent' THEN 0 WHEN 'backfill' THEN 1 ELSE 2 END AS place
  FROM rpicks
  UNION ALL
  SELECT user_id, 'TF-IDF', tag_name, rank, CASE slot WHEN 'tag' THEN 0 ELSE 2 END
  FROM tpicks WHERE user_id NOT IN (SELECT user_id FROM rpicks)
  UNION ALL
  SELECT u.user_id, 'Popular', p.tag_name, p.rank, CASE p.slot WHEN 'tag' THEN 0 ELSE 2 END
  FROM (SELECT DISTINCT user_id FROM inter) u, popular p
  WHERE u.user_id NOT IN (SELECT user_id FROM rpicks) AND u.user_id NOT IN (SELECT user_id FROM tpicks)
    AND p.rank <= CASE p.slot WHEN 'tag' THEN 8 ELSE 2 END)""",
)
FIT_IDF_SQL = _with(
    """
SELECT tag, count(DISTINCT item_id) AS df,
       ln((SELECT count(DISTINCT item_id) FROM cat) / count(DISTINCT item_id)) AS idf
FROM rel WHERE tag IS NOT NULL GROUP BY tag"""
)
TAG_COOCCURRENCE_SQL = _with(
    """
SELECT a.tag AS tag_a, b.tag AS tag_b, count(DISTINCT a.item_id) AS n_items
FROM (SELECT DISTINCT item_id, tag FROM bridge) a
JOIN (SELECT DISTINCT item_id, tag FROM bridge) b ON a.item_id = b.item_id AND a.tag < b.tag
GROUP BY 1, 2"""
)
DISTINCT_INTERACTIONS_SQL = _with("SELECT user_id, item_id FROM inter")
USER_ACTIVITY_SQL = _with("SELECT user_id, count(*) AS n_items FROM inter GROUP BY 1")
ACTIVE_INTERACTIONS_SQL = _with("SELECT user_id, item_id FROM active")
WATCHED_TOPICS_SQL = _with("SELECT user_id, item_id, tag, person FROM wt")
ELIGIBLE_USERS_SQL = _with("SELECT user_id, n_qualifying, n_recent FROM elig")
TAG_FREQUENCY_SQL = _with("SELECT user_id, tag, tf FROM tf")
PEOPLE_FREQUENCY_SQL = _with("SELECT user_id, person, pf FROM pf")
TFIDF_SCORES_SQL = _with("SELECT user_id, tag, tf, score, CAST(rank AS INTEGER) AS rank FROM s90")
PEOPLE_RANKING_SQL = _with("SELECT user_id, person, pf, CAST(rank AS INTEGER) AS rank FROM pr")
TFIDF_PICKS_SQL = _with("SELECT user_id, slot, CAST(rank AS INTEGER) AS rank, tag_name, tag_score FROM tpicks")
TFIDF_TOPICS_SQL = _with(_enriched("tpicks", "TF-IDF"))
RECENCY_PICKS_SQL = _with("SELECT user_id, slot, CAST(rank AS INTEGER) AS rank, tag_name, tag_score FROM rpicks")
RECENCY_TOPICS_SQL = _with(_enriched("rpicks", "Recency TF-IDF"))
BACKFILL_TAGS_SQL = _with(
    "SELECT user_id, CAST(rank AS INTEGER) AS rank, tag_name, tag_score FROM rpicks WHERE slot = 'backfill'"
)
APPEND_TOPICS_SQL = _with(_enriched("tpicks", "TF-IDF") + "\nUNION ALL\n" + _enriched("tpicks", "TF-IDF"))
REPLACE_TOPICS_SQL = _with(_enriched("tpicks", "TF-IDF") + "\nUNION ALL\n" + _enriched("rpicks", "Recency TF-IDF"))
TOPIC_AUDIENCE_INDEX_SQL = _with(
    """
SELECT slot, tag_name, count(DISTINCT user_id) AS n_users,
       count(DISTINCT user_id) FILTER (WHERE rank = 1) AS top_rank_users
FROM tpicks GROUP BY 1, 2"""
)
TOPIC_CHURN_DAY_OVER_DAY_SQL = (
    "WITH\n"
    + _base().strip()
    + ",\n"
    + _base("2026-12-30", "_y").strip()
    + """
SELECT user_id, slot, tag_name, 'added' AS change FROM (
  SELECT user_id, slot, tag_name FROM tpicks EXCEPT SELECT user_id, slot, tag_name FROM tpicks_y)
UNION ALL
SELECT user_id, slot, tag_name, 'removed' FROM (
  SELECT user_id, slot, tag_name FROM tpicks_y EXCEPT SELECT user_id, slot, tag_name FROM tpicks)
"""
)
WEEKLY_TOPIC_SHIFT_SQL = (
    "WITH\n"
    + _base().strip()
    + ",\n"
    + _base("2026-12-25", "_w").strip()
    + """
SELECT user_id, tag_name, 'entered' AS change FROM (
  SELECT user_id, tag_name FROM tpicks EXCEPT SELECT user_id, tag_name FROM tpicks_w)
UNION ALL
SELECT user_id, tag_name, 'left' FROM (
  SELECT user_id, tag_name FROM tpicks_w EXCEPT SELECT user_id, tag_name FROM tpicks)
"""
)
DENSE_ID_INDEX_SQL = _with(
    """
SELECT 'user' AS kind, user_id AS id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT user_id FROM active)
UNION ALL
SELECT 'item', item_id, CAST(row_number() OVER (ORDER BY item_id) - 1 AS INTEGER)
FROM (SELECT DISTINCT item_id FROM active)"""
)
STANDIN_ITEM_SCORES_SQL = _with(
    "SELECT user_id, item_id, rating, CAST(rank AS INTEGER) AS rank FROM standin WHERE rank <= 100"
)
ROLLUP_SCORES_SQL = _with("SELECT user_id, kind, name, score FROM rsc")
COLLAPSE_TIES_SQL = _with("SELECT user_id, kind, name, score FROM coll")
ROLLUP_TOPICS_SQL = _with(_enriched("apicks", "ALS"))
SORT_TOPICS_SQL = _with(
    "SELECT user_id, tag_name, tag_score FROM apicks ORDER BY user_id DESC, tag_score DESC, tag_name"
)
COVERAGE_AUDIT_SQL = _with(
    """
SELECT (SELECT count(*) FROM elig) AS eligible,
       (SELECT count(*) FROM elig WHERE n_recent = 0) AS without_recent,
       (SELECT count(DISTINCT user_id) FROM tpicks) AS tfidf_users,
       (SELECT count(DISTINCT user_id) FROM rpicks) AS recency_users,
       (SELECT count(DISTINCT user_id) FROM active) AS active_users"""
)
TOPIC_NAME_FANOUT_SQL = """
SELECT name, count(*) AS n_rows, list_sort(list_distinct(list(type))) AS types
FROM topics GROUP BY name HAVING count(*) > 1
"""
UNKNOWN_WATCHED_ITEMS_SQL = _with(
    """
SELECT i.item_id, count(DISTINCT i.user_id) AS n_users,
       bool_or(k.item_id IS NOT NULL) AS looks_like_known
FROM inter i LEFT JOIN (SELECT DISTINCT item_id FROM cat) k ON k.item_id = lower(trim(i.item_id))
WHERE i.item_id NOT IN (SELECT item_id FROM cat)
GROUP BY 1"""
)
CATALOG_COVERAGE_SQL = _with(
    """
SELECT c.kind, count(*) AS rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM rel r WHERE r.item_id = c.item_id AND r.kind = c.kind))
         AS with_relevant_tags,
       count(*) FILTER (WHERE c.actors IS NOT NULL AND c.directors IS NOT NULL
                          AND len(list_concat(c.actors[1:5], c.directors[1:5])) > 0) AS with_people,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM bridge b WHERE b.item_id = c.item_id AND b.kind = c.kind))
         AS qualifying
FROM cat c GROUP BY c.kind"""
)
LATE_ARRIVAL_REPORT_SQL = """
SELECT day, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) >=
                              (date_diff('day', DATE '1970-01-01', day) + 1) * 86400000000 + 6 * 3600000000)
         AS late_rows,
       CAST(max(floor(epoch_us(ingested_at) / 86400000000) - date_diff('day', DATE '1970-01-01', day))
            AS INTEGER) AS max_delay_days
FROM watch_history GROUP BY day
"""
PEOPLE_BOTH_ROLES_SQL = _with(
    """
SELECT r.name, count(DISTINCT p.item_id) AS n_items
FROM (SELECT name FROM topics WHERE type IN ('Actor', 'Director')
      GROUP BY name HAVING count(DISTINCT type) = 2) r
LEFT JOIN (SELECT DISTINCT item_id, p AS person FROM (
    SELECT item_id, unnest(list_concat(actors[1:5], directors[1:5])) AS p FROM cat
    WHERE actors IS NOT NULL AND directors IS NOT NULL)) p ON p.person = r.name
GROUP BY r.name"""
)
ITEM_AUDIENCE_SQL = _with(
    """
SELECT item_id, count(DISTINCT user_id) AS n_users, count(DISTINCT (user_id, day)) AS n_user_days,
       count(*) AS n_views
FROM views WHERE item_id IN (SELECT item_id FROM cat) GROUP BY 1"""
)
TAG_DAILY_VIEWERS_SQL = _with(
    """
SELECT v.day, t.name AS tag, count(DISTINCT v.user_id) AS n_users, count(DISTINCT v.item_id) AS n_items
FROM (SELECT user_id, day, item_id FROM (
        SELECT user_id, day, unnest(item_ids) AS item_id FROM watch_history WHERE user_id IS NOT NULL)
      WHERE item_id IS NOT NULL) v
JOIN itopics t ON t.item_id = v.item_id AND t.kind = 'tag'
GROUP BY 1, 2"""
)
USER_DAILY_ACTIVITY_SQL = """
SELECT h.user_id, h.day, coalesce(v.n_views, 0) AS n_views, coalesce(v.n_distinct_items, 0) AS n_distinct_items,
       h.n_platforms
FROM (SELECT user_id, day, count(DISTINCT lower(platform)) AS n_platforms
      FROM watch_history WHERE user_id IS NOT NULL GROUP BY 1, 2) h
LEFT JOIN (SELECT user_id, day, count(*) AS n_views, count(DISTINCT item_id) AS n_distinct_items FROM (
             SELECT user_id, day, unnest(item_ids) AS item_id FROM watch_history WHERE user_id IS NOT NULL)
           WHERE item_id IS NOT NULL GROUP BY 1, 2) v
ON v.user_id = h.user_id AND v.day = h.day
"""
PLATFORM_DAILY_VIEWERS_SQL = """
SELECT day, coalesce(lower(platform), 'unknown') AS platform, count(DISTINCT user_id) AS n_users,
       count(*) AS n_rows
FROM watch_history GROUP BY 1, 2
"""
PEOPLE_AUDIENCE_SQL = _with(
    """
SELECT t.name AS person, count(DISTINCT i.user_id) AS n_users, count(DISTINCT i.item_id) AS n_items
FROM inter i JOIN itopics t ON t.item_id = i.item_id AND t.kind = 'person' GROUP BY 1"""
)
TAG_TREND_SQL = _with(
    """
SELECT tag, users_15, users_90, share_15, share_90, share_15 / share_90 AS lift FROM (
  SELECT tag, users_15, users_90,
         users_15 / (SELECT count(DISTINCT user_id) FROM inter
                     WHERE last_day >= DATE '2026-12-31' - INTERVAL 14 DAY) AS share_15,
         users_90 / (SELECT count(DISTINCT user_id) FROM inter) AS share_90
  FROM (SELECT t.name AS tag,
               count(DISTINCT i.user_id) FILTER (WHERE i.last_day >= DATE '2026-12-31' - INTERVAL 14 DAY)
                 AS users_15,
               count(DISTINCT i.user_id) AS users_90
        FROM inter i JOIN itopics t ON t.item_id = i.item_id AND t.kind = 'tag' GROUP BY 1))"""
)
USER_TAG_VECTORS_SQL = _with(
    """
SELECT user_id, tag, score / sqrt(sum(score * score) OVER (PARTITION BY user_id)) AS weight
FROM s90 WHERE score > 0"""
)
HISTORY_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT user_id, day, item_ids, ingested_at, platform,
         CASE WHEN user_id IS NULL THEN 'null_user'
              WHEN item_ids IS NULL THEN 'null_items'
              WHEN len(item_ids) = 0 THEN 'empty_items'
              WHEN list_count(item_ids) = 0 THEN 'null_item'
              WHEN day > DATE '2026-12-31' THEN 'future_day' END AS reason
  FROM watch_history)
WHERE reason IS NOT NULL
"""
CATALOG_QUARANTINE_SQL = _with(
    """
SELECT * FROM (
  SELECT item_id, kind,
         CASE WHEN tags IS NULL OR len(tags) = 0 THEN 'no_tags'
              WHEN actors IS NULL OR directors IS NULL THEN 'no_cast'
              WHEN len(actors) = 0 AND len(directors) = 0 THEN 'no_people'
              WHEN (SELECT count(DISTINCT c2.kind) FROM cat c2 WHERE c2.item_id = c.item_id) > 1
                THEN 'duplicate_id' END AS reason
  FROM cat c)
WHERE reason IS NOT NULL"""
)
HISTORY_DAILY_COMPACTION_SQL = """
SELECT b.user_id, b.day, i.item_ids, b.n_batches, b.last_ingested_at
FROM (SELECT user_id, day, count(*) AS n_batches, max(ingested_at) AS last_ingested_at
      FROM watch_history WHERE user_id IS NOT NULL GROUP BY 1, 2) b
JOIN (SELECT user_id, day, list_sort(list(DISTINCT item_id)) AS item_ids FROM (
        SELECT user_id, day, unnest(item_ids) AS item_id FROM watch_history WHERE user_id IS NOT NULL)
      WHERE item_id IS NOT NULL GROUP BY 1, 2) i
ON i.user_id = b.user_id AND i.day = b.day
"""
STAGE_COUNTS_SQL = _with(
    """
SELECT 'history_rows' AS stage, count(*) AS n FROM hist
UNION ALL SELECT 'published_tags', count(*) FROM tags_ok
UNION ALL SELECT 'known_people', count(*) FROM people_ok
UNION ALL SELECT 'bridge_rows', count(*) FROM bridge
UNION ALL SELECT 'interactions_90', count(*) FROM inter
UNION ALL SELECT 'interactions_15', count(*) FROM inter WHERE last_day >= DATE '2026-12-31' - INTERVAL 14 DAY
UNION ALL SELECT 'tag_frequency_90', count(*) FROM tf
UNION ALL SELECT 'people_frequency', count(*) FROM pf
UNION ALL SELECT 'eligible_users', count(*) FROM elig
UNION ALL SELECT 'tfidf_picks', count(*) FROM tpicks
UNION ALL SELECT 'recency_picks', count(*) FROM rpicks
UNION ALL SELECT 'tfidf_output', count(*) FROM tpicks p LEFT JOIN topics t ON t.name = p.tag_name
UNION ALL SELECT 'recency_output', count(*) FROM rpicks p LEFT JOIN topics t ON t.name = p.tag_name"""
)
TOPICS_RERUN_AFTER_STOP_SQL = TFIDF_TOPICS_SQL
FLATTEN_TOPIC_LISTS_SQL = _with(
    """
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id
                               ORDER BY CASE slot WHEN 'recent' THEN 0 WHEN 'backfill' THEN 1 ELSE 2 END, rank) AS INTEGER)
           AS position,
       tag_name, tag_score
FROM rpicks"""
)
TOP_BILLED_PEOPLE_SQL = _with(
    """
SELECT item_id, kind,
       CASE WHEN actors IS NULL OR directors IS NULL THEN NULL
            ELSE list_filter(list_concat(actors[1:5], directors[1:5]),
                             lambda x, i: list_position(list_concat(actors[1:5], directors[1:5]), x) = i)
       END AS people
FROM cat"""
)
ALS_TRAINING_RATINGS_SQL = _with(
    """
SELECT a.user_id, a.item_id, CAST(u.idx AS INTEGER) AS user_idx, CAST(i.idx AS INTEGER) AS item_idx,
       CAST(1.0 AS FLOAT) AS rating
FROM active a
JOIN (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS idx FROM (SELECT DISTINCT user_id FROM active)) u
  ON u.user_id = a.user_id
JOIN (SELECT item_id, row_number() OVER (ORDER BY item_id) - 1 AS idx FROM (SELECT DISTINCT item_id FROM active)) i
  ON i.item_id = a.item_id"""
)
_PACKED = """list({col} ORDER BY CASE slot WHEN 'tag' THEN 0 ELSE 1 END, rank)"""
USER_TOPIC_PROFILE_UPSERT_SQL = (
    "WITH\n"
    + _base().strip()
    + ",\n"
    + _base("2026-12-30", "_y").strip()
    + f"""
SELECT user_id, 'TF-IDF' AS model, {_PACKED.format(col="tag_name")} AS names,
       {_PACKED.format(col="tag_score")} AS scores, DATE '2026-12-31' AS updated_on
FROM tpicks GROUP BY user_id
UNION ALL
SELECT user_id, 'TF-IDF', {_PACKED.format(col="tag_name")}, {_PACKED.format(col="tag_score")}, DATE '2026-12-30'
FROM tpicks_y WHERE user_id NOT IN (SELECT user_id FROM tpicks) GROUP BY user_id
"""
)
ITEM_TOPIC_SETS_SQL = _with(
    """
SELECT item_id, min(title) AS title, list_sort(list(DISTINCT tag)) AS tags,
       list_sort(list(DISTINCT person)) AS people
FROM bridge GROUP BY item_id"""
)
MERGE_HISTORIES_SQL = _with("SELECT user_id, list_sort(list(item_id)) AS item_ids FROM inter GROUP BY user_id")
PACK_TOPICS_SQL = _with(
    """
SELECT user_id,
       list({'tag_name': tag_name, 'tag_score': tag_score}
            ORDER BY CASE slot WHEN 'tag' THEN 0 ELSE 1 END, rank) AS topics,
       list(tag_name ORDER BY CASE slot WHEN 'tag' THEN 0 ELSE 1 END, rank) AS names
FROM tpicks GROUP BY user_id"""
)
USER_PROFILE_SQL = _with(
    """
SELECT i.user_id, list_sort(list(DISTINCT i.item_id)) AS item_ids,
       coalesce(list_sort(list(DISTINCT b.title) FILTER (WHERE b.title IS NOT NULL)), []::VARCHAR[]) AS titles
FROM inter i JOIN (SELECT DISTINCT item_id, title FROM bridge) b ON b.item_id = i.item_id
GROUP BY i.user_id"""
)
IDF_DRIFT_SQL = _with(
    """
SELECT t.name AS tag, s.idf AS supplied, l.idf AS learnt, s.idf - l.idf AS gap
FROM tags_ok t
LEFT JOIN (SELECT tag, idf FROM idf_weights WHERE idf IS NOT NULL) s ON s.tag = t.name
LEFT JOIN (SELECT tag, ln((SELECT count(DISTINCT item_id) FROM cat) / count(DISTINCT item_id)) AS idf
           FROM rel WHERE tag IS NOT NULL GROUP BY tag) l ON l.tag = t.name"""
)

TOPIC_SHELVES_SQL = _with(
    """
SELECT p.user_id, p.slot, CAST(p.rank AS INTEGER) AS rank, p.tag_name,
       coalesce((list(c.item_id ORDER BY c.place) FILTER (WHERE c.place <= 10)), []) AS items
FROM tpicks p LEFT JOIN candidates c USING (user_id, slot, tag_name)
GROUP BY ALL""",
    "audience AS (SELECT item_id, count(*) AS viewers FROM inter GROUP BY 1)",
    """
candidates AS (
  SELECT p.user_id, p.slot, p.tag_name, t.item_id,
         row_number() OVER (PARTITION BY p.user_id, p.slot, p.tag_name
                            ORDER BY coalesce(a.viewers, 0) DESC, t.item_id) AS place
  FROM tpicks p JOIN itopics t ON t.kind = p.slot AND t.name = p.tag_name
  LEFT JOIN audience a ON a.item_id = t.item_id
  WHERE NOT EXISTS (SELECT 1 FROM inter i WHERE i.user_id = p.user_id AND i.item_id = t.item_id))""",
)


def _published_on(day: str, suffix: str) -> tuple[str, str]:
    """CTEs of one past day with that day's weights, and its rows of both models."""
    vector = f"(SELECT tag, idf FROM ({READ_IDF_SQL}) WHERE day = DATE '{day}')"
    rows = " UNION ALL ".join(
        f"({_enriched(picks + suffix, model)})" for picks, model in (("tpicks", "TF-IDF"), ("rpicks", "Recency TF-IDF"))
    )
    known = f"EXISTS (SELECT 1 FROM idf_vectors WHERE day = DATE '{day}' AND weights IS NOT NULL)"
    return _base(day, suffix).replace("LEFT JOIN idf_weights i", f"LEFT JOIN {vector} i"), (
        f"SELECT DATE '{day}' AS day, * FROM ({rows}) WHERE {known}"
    )


_PAST_DAYS = [_published_on(f"2026-12-{day}", f"_{day}") for day in range(24, 31)]
TOPICS_BACKFILL_SQL = f"WITH {', '.join(ctes for ctes, _ in _PAST_DAYS)} " + " UNION ALL ".join(rows for _, rows in _PAST_DAYS)

_WATCHED_ON = """
  SELECT d.run_day, v.user_id, v.item_id, count(DISTINCT v.day) AS n_days, max(v.day) AS last_day
  FROM days d JOIN all_views v ON v.day BETWEEN d.run_day - INTERVAL 89 DAY AND d.run_day GROUP BY 1, 2, 3"""
SLIDING_INTERACTIONS_SQL = f"""
WITH all_views AS (
  SELECT * FROM (SELECT user_id, day, unnest(item_ids) AS item_id FROM watch_history WHERE user_id IS NOT NULL)
  WHERE item_id IS NOT NULL),
days AS (SELECT CAST(unnest(range(DATE '2026-12-26', DATE '2027-01-01', INTERVAL 1 DAY)) AS DATE) AS run_day),
tables AS ({_WATCHED_ON}),
moves AS (
  SELECT run_day, user_id, item_id, n_days, last_day, 1 AS now FROM tables
  UNION ALL
  SELECT CAST(run_day + INTERVAL 1 DAY AS DATE), user_id, item_id, n_days, last_day, 0 FROM tables)
SELECT run_day, user_id, item_id, coalesce(max(n_days) FILTER (WHERE now = 1), 0) AS n_days,
       max(last_day) FILTER (WHERE now = 1) AS last_day
FROM moves WHERE run_day BETWEEN DATE '2026-12-27' AND DATE '2026-12-31'
GROUP BY 1, 2, 3
HAVING count(*) = 1 OR min(n_days) <> max(n_days) OR min(last_day) <> max(last_day)
"""

ORACLES: dict[str, str] = {
    "sliding_interactions": SLIDING_INTERACTIONS_SQL,
    "topic_shelves": TOPIC_SHELVES_SQL,
    "topics_backfill": TOPICS_BACKFILL_SQL,
    "read_history_window": READ_HISTORY_WINDOW_SQL,
    "read_catalog": READ_CATALOG_SQL,
    "read_topics": READ_TOPICS_SQL,
    "published_tags": PUBLISHED_TAGS_SQL,
    "known_people": KNOWN_PEOPLE_SQL,
    "tag_weights": TAG_WEIGHTS_SQL,
    "explode_tags": EXPLODE_TAGS_SQL,
    "relevant_tags": RELEVANT_TAGS_SQL,
    "item_topic_pairs": ITEM_TOPIC_PAIRS_SQL,
    "item_topic_bridge": ITEM_TOPIC_BRIDGE_SQL,
    "tag_vocabulary_index": TAG_VOCABULARY_INDEX_SQL,
    "read_idf": READ_IDF_SQL,
    "serving_profiles": SERVING_PROFILES_SQL,
    "fit_idf": FIT_IDF_SQL,
    "tag_cooccurrence": TAG_COOCCURRENCE_SQL,
    "distinct_interactions": DISTINCT_INTERACTIONS_SQL,
    "user_activity": USER_ACTIVITY_SQL,
    "active_interactions": ACTIVE_INTERACTIONS_SQL,
    "watched_topics": WATCHED_TOPICS_SQL,
    "eligible_users": ELIGIBLE_USERS_SQL,
    "tag_frequency": TAG_FREQUENCY_SQL,
    "people_frequency": PEOPLE_FREQUENCY_SQL,
    "tfidf_scores": TFIDF_SCORES_SQL,
    "people_ranking": PEOPLE_RANKING_SQL,
    "tfidf_picks": TFIDF_PICKS_SQL,
    "tfidf_topics": TFIDF_TOPICS_SQL,
    "recency_picks": RECENCY_PICKS_SQL,
    "recency_topics": RECENCY_TOPICS_SQL,
    "backfill_tags": BACKFILL_TAGS_SQL,
    "append_topics": APPEND_TOPICS_SQL,
    "replace_topics": REPLACE_TOPICS_SQL,
    "topic_audience_index": TOPIC_AUDIENCE_INDEX_SQL,
    "topic_churn_day_over_day": TOPIC_CHURN_DAY_OVER_DAY_SQL,
    "dense_id_index": DENSE_ID_INDEX_SQL,
    "standin_item_scores": STANDIN_ITEM_SCORES_SQL,
    "rollup_scores": ROLLUP_SCORES_SQL,
    "collapse_ties": COLLAPSE_TIES_SQL,
    "rollup_topics": ROLLUP_TOPICS_SQL,
    "sort_topics": SORT_TOPICS_SQL,
    "coverage_audit": COVERAGE_AUDIT_SQL,
    "topic_name_fanout": TOPIC_NAME_FANOUT_SQL,
    "unknown_watched_items": UNKNOWN_WATCHED_ITEMS_SQL,
    "catalog_coverage": CATALOG_COVERAGE_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "people_both_roles": PEOPLE_BOTH_ROLES_SQL,
    "item_audience": ITEM_AUDIENCE_SQL,
    "tag_daily_viewers": TAG_DAILY_VIEWERS_SQL,
    "user_daily_activity": USER_DAILY_ACTIVITY_SQL,
    "platform_daily_viewers": PLATFORM_DAILY_VIEWERS_SQL,
    "people_audience": PEOPLE_AUDIENCE_SQL,
    "tag_trend": TAG_TREND_SQL,
    "user_tag_vectors": USER_TAG_VECTORS_SQL,
    "history_quarantine": HISTORY_QUARANTINE_SQL,
    "catalog_quarantine": CATALOG_QUARANTINE_SQL,
    "history_daily_compaction": HISTORY_DAILY_COMPACTION_SQL,
    "stage_counts": STAGE_COUNTS_SQL,
    "idf_drift": IDF_DRIFT_SQL,
    "user_profile": USER_PROFILE_SQL,
    "item_topic_sets": ITEM_TOPIC_SETS_SQL,
    "als_training_ratings": ALS_TRAINING_RATINGS_SQL,
    "user_topic_profile_upsert": USER_TOPIC_PROFILE_UPSERT_SQL,
    "top_billed_people": TOP_BILLED_PEOPLE_SQL,
    "merge_histories": MERGE_HISTORIES_SQL,
    "pack_topics": PACK_TOPICS_SQL,
    "flatten_topic_lists": FLATTEN_TOPIC_LISTS_SQL,
    "weekly_topic_shift": WEEKLY_TOPIC_SHIFT_SQL,
}
