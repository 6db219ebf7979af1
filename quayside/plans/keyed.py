"""Keyed-store jobs: current state, counters, sets, scored sets, lists, sketches and channels.

Each job reads the whole ``key_changes`` table under ``root`` and returns a DataFrame.
Parameters that a caller may change (keys, patterns, bounds, seeds) are keyword arguments
with the defaults of the daily reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import keyed as K
from quayside.sources.tables import read_table

# Sets compared by the set-algebra reports: the shared tag set and the first two tag sets.
TAG_SETS = ("tags:global", "tags:00000000", "tags:00000001")
GLOBAL_BOARD = "board:global"


def _changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "key_changes")


def set_members(spark: SparkSession, root: str) -> DataFrame:
    """Current members of every set key, with the set's size."""
    return K.set_members(_changes(spark, root)).select("key", "member", "size")


def set_union(spark: SparkSession, root: str, prefix: str = "tags:") -> DataFrame:
    """Distinct members of every set whose key starts with ``prefix``."""
    members = K.set_members(_changes(spark, root).where(F.col("key").startswith(prefix)), with_size=False)
    return K.set_union(members, F.col("key").startswith(prefix))


def set_intersect(spark: SparkSession, root: str, keys: tuple[str, ...] = TAG_SETS) -> DataFrame:
    """Members present in every one of ``keys``."""
    members = K.set_members(_changes(spark, root).where(F.col("key").isin(*keys)), with_size=False)
    return K.set_intersect(members, list(keys))


def set_difference(spark: SparkSession, root: str, keys: tuple[str, ...] = TAG_SETS) -> DataFrame:
    """Members of the first of ``keys`` that are in none of the others."""
    members = K.set_members(_changes(spark, root).where(F.col("key").isin(*keys)), with_size=False)
    return K.set_difference(members, keys[0], list(keys[1:]))


def sorted_set_scores(spark: SparkSession, root: str) -> DataFrame:
    """Current score of every member of every scored set, with the set's member count."""
    return K.scores(_changes(spark, root)).select("key", "member", "score", "members")


def sort_tags_by_board_score(spark: SparkSession, root: str, prefix: str = "tags:",
                             board: str = GLOBAL_BOARD) -> DataFrame:
    """Members of every tag set ordered by their score on ``board`` (0 when absent), highest first."""
    changes = _changes(spark, root)
    members = K.set_members(changes.where(F.col("key").startswith(prefix)), with_size=False)
    weights = K.scores(changes.where(F.col("key") == board), with_count=False).select("member", F.col("score").alias("weight"))
    return K.sort_by_weights(members.select("key", "member"), weights).select("key", "member", "weight", "pos")


def sample_set_members(spark: SparkSession, root: str, n: int = 5, seed: int = 7) -> DataFrame:
    """Up to ``n`` members of every set, drawn repeatably from ``seed``."""
    return K.sample_members(K.set_members(_changes(spark, root), with_size=False), n, seed)


def latest_key_state(spark: SparkSession, root: str) -> DataFrame:
    """Current string value of every key holding one."""
    return K.latest_values(_changes(spark, root))


def key_counters(spark: SparkSession, root: str) -> DataFrame:
    """Counter value of every key with a counter command since its last delete."""
    return K.counters(_changes(spark, root))


def counter_history(spark: SparkSession, root: str) -> DataFrame:
    """Counter value before and after every change of a counter key."""
    return K.counter_history(_changes(spark, root))


def keys_alive_as_of(spark: SparkSession, root: str, as_of: str = "2024-01-31T12:00:00Z") -> DataFrame:
    """String keys alive at ``as_of`` with value, expiry and remaining milliseconds."""
    return K.keys_alive(_changes(spark, root), F.lit(as_of).cast("timestamp"))


def match_key_pattern(spark: SparkSession, root: str, pattern: str = "session:00*") -> DataFrame:
    """Distinct keys matching a wildcard pattern."""
    return K.keys_matching(_changes(spark, root), pattern)


def hash_field_maps(spark: SparkSession, root: str) -> DataFrame:
    """Current fields of every hash key, one row per field, with the key's field count."""
    return K.hash_fields(_changes(spark, root)).select("key", "field", "value", "n_fields")


def distinct_members_sketch(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct members per cardinality key, and over all of them (key null)."""
    return K.distinct_member_estimates(_changes(spark, root))


def bitmap_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Bits set per bitmap key, the first set bit, and positions set in any or all keys."""
    return K.bitmap_summary(_changes(spark, root))


def rank_members(spark: SparkSession, root: str) -> DataFrame:
    """Zero-based rank of every member within its scored set."""
    return K.rank_members(K.scores(_changes(spark, root), with_count=False))


def top_members(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-scored members of every scored set."""
    return K.top_members(K.scores(_changes(spark, root), with_count=False), k)


def members_in_score_range(spark: SparkSession, root: str, lo: float = 100.0, hi: float = 500.0) -> DataFrame:
    """Members with a score in ``[lo, hi]``, their position in the range and the range's size."""
    return K.members_in_range(K.scores(_changes(spark, root), with_count=False), lo, hi).select(
        "key", "member", "score", "pos", "in_range")


def combine_board_scores(spark: SparkSession, root: str, board: str = GLOBAL_BOARD,
                         board_weight: float = 2.0) -> DataFrame:
    """Weighted union of all scored sets; ``board`` weighs ``board_weight``, the others 1."""
    weight = F.when(F.col("key") == board, F.lit(board_weight)).otherwise(F.lit(1.0))
    return K.combine_scores(K.scores(_changes(spark, root), with_count=False), weight)


def ordered_lists(spark: SparkSession, root: str) -> DataFrame:
    """Final contents of every list key, one row per element, with the list's length."""
    return K.list_contents(_changes(spark, root))


def fan_out_messages(spark: SparkSession, root: str) -> DataFrame:
    """Receivers of every published message from channel and pattern subscriptions."""
    return K.message_receivers(_changes(spark, root))


_C = """c AS (SELECT DISTINCT seq, ts, key, lower(op) AS op, field, member, value, amount, ttl_ms
            FROM key_changes)"""

_SETS = f"""{_C},
sd AS (SELECT key, max(seq) AS dseq FROM c WHERE op = 'del' GROUP BY key),
sm AS (SELECT key, member, arg_max(op, seq) AS lop, max(seq) AS mseq FROM c
       WHERE op IN ('sadd', 'srem') AND member IS NOT NULL GROUP BY key, member),
sets AS (SELECT sm.key, sm.member FROM sm LEFT JOIN sd ON sd.key = sm.key
         WHERE lop = 'sadd' AND (dseq IS NULL OR mseq > dseq))"""

# Scores by replaying each member's changes (with its key's deletes) in order.
_SCORES = f"""{_C},
ev AS (SELECT key, member, seq, op, amount FROM c WHERE op IN ('zadd', 'zincrby', 'zrem') AND member IS NOT NULL
       UNION ALL
       SELECT d.key, m.member, d.seq, 'del', NULL FROM c d
       JOIN (SELECT DISTINCT key, member FROM c WHERE op IN ('zadd', 'zincrby', 'zrem') AND member IS NOT NULL) m
         ON m.key = d.key WHERE d.op = 'del'),
seg AS (SELECT *, sum(CASE WHEN op IN ('zrem', 'del') OR (op = 'zadd' AND amount IS NOT NULL) THEN 1 ELSE 0 END)
                    OVER (PARTITION BY key, member ORDER BY seq) AS g FROM ev),
lastseg AS (SELECT key, member, max(g) AS g FROM seg GROUP BY key, member),
fin AS (SELECT s.key, s.member,
               max(CASE WHEN op = 'zadd' AND amount IS NOT NULL THEN 1 ELSE 0 END) AS has_add,
               sum(CASE WHEN op = 'zadd' THEN amount WHEN op = 'zincrby' THEN amount END) AS score
        FROM seg s JOIN lastseg l ON l.key = s.key AND l.member = s.member AND l.g = s.g
        GROUP BY s.key, s.member),
scores AS (SELECT key, member, score FROM fin WHERE score IS NOT NULL)"""

# DuckDB statement of set_members.
SET_MEMBERS_SQL = f"""WITH {_SETS}
SELECT key, member, count(*) OVER (PARTITION BY key) AS size FROM sets"""

# DuckDB statement of set_union over the tag sets.
SET_UNION_SQL = f"""WITH {_SETS}
SELECT DISTINCT member FROM sets WHERE starts_with(key, 'tags:')"""

# DuckDB statement of set_intersect over the three compared tag sets.
SET_INTERSECT_SQL = f"""WITH {_SETS}
SELECT member FROM sets WHERE key IN ('tags:global', 'tags:00000000', 'tags:00000001')
GROUP BY member HAVING count(DISTINCT key) = 3"""

# DuckDB statement of set_difference over the three compared tag sets.
SET_DIFFERENCE_SQL = f"""WITH {_SETS}
SELECT member FROM sets WHERE key = 'tags:global'
EXCEPT
SELECT member FROM sets WHERE key IN ('tags:00000000', 'tags:00000001')"""

# DuckDB statement of sorted_set_scores.
SORTED_SET_SCORES_SQL = f"""WITH {_SCORES}
SELECT key, member, score, count(*) OVER (PARTITION BY key) AS members FROM scores"""

# DuckDB statement of sort_tags_by_board_score.
SORT_TAGS_BY_BOARD_SCORE_SQL = f"""WITH {_SCORES}, {_SETS.replace(_C + ',', '')},
w AS (SELECT sets.key, sets.member, coalesce(b.score, 0.0) AS weight
      FROM sets LEFT JOIN scores b ON b.key = 'board:global' AND b.member = sets.member
      WHERE starts_with(sets.key, 'tags:'))
SELECT key, member, weight, row_number() OVER (PARTITION BY key ORDER BY weight DESC, member) - 1 AS pos FROM w"""

# DuckDB statement of rank_members.
RANK_MEMBERS_SQL = f"""WITH {_SCORES}
SELECT key, member, score, row_number() OVER (PARTITION BY key ORDER BY score, member) - 1 AS rank FROM scores"""

# DuckDB statement of top_members.
TOP_MEMBERS_SQL = f"""WITH {_SCORES},
r AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY score DESC, member DESC) - 1 AS rank FROM scores)
SELECT key, CAST(rank AS INTEGER) AS rank, member, score FROM r WHERE rank < 10"""

# DuckDB statement of members_in_score_range with bounds 100 and 500.
MEMBERS_IN_SCORE_RANGE_SQL = f"""WITH {_SCORES},
q AS (SELECT * FROM scores WHERE score BETWEEN 100 AND 500)
SELECT key, member, score, row_number() OVER (PARTITION BY key ORDER BY score, member) - 1 AS pos,
       count(*) OVER (PARTITION BY key) AS in_range FROM q"""

# DuckDB statement of combine_board_scores.
COMBINE_BOARD_SCORES_SQL = f"""WITH {_SCORES}
SELECT member, sum(CASE WHEN key = 'board:global' THEN 2.0 ELSE 1.0 END * score) AS score, count(*) AS n_keys
FROM scores GROUP BY member"""

# DuckDB statement of latest_key_state: each key's changes replayed in order by a recursive walk.
LATEST_KEY_STATE_SQL = f"""WITH RECURSIVE {_C},
e AS (SELECT key, op, value, row_number() OVER (PARTITION BY key ORDER BY seq) AS rn
      FROM c WHERE op IN ('set', 'setnx', 'setxx', 'del')),
s(key, rn, held, val) AS (
  SELECT DISTINCT key, 0::BIGINT, false, NULL::VARCHAR FROM e
  UNION ALL
  SELECT e.key, e.rn,
         CASE WHEN e.op = 'set' THEN true WHEN e.op = 'del' THEN false WHEN e.op = 'setnx' THEN true ELSE s.held END,
         CASE WHEN e.op = 'set' THEN e.value WHEN e.op = 'del' THEN NULL
              WHEN e.op = 'setnx' AND NOT s.held THEN e.value WHEN e.op = 'setxx' AND s.held THEN e.value
              ELSE s.val END
  FROM s JOIN e ON e.key = s.key AND e.rn = s.rn + 1)
SELECT key, val AS value FROM s
WHERE held AND rn = (SELECT max(rn) FROM e WHERE e.key = s.key)"""

_COUNTER_ROWS = f"""{_C},
k AS (SELECT DISTINCT key FROM c WHERE op IN ('incrby', 'decrby', 'incrbyfloat') AND amount IS NOT NULL),
r AS (SELECT c.seq, c.key, c.op,
             (op = 'set' AND TRY_CAST(value AS DOUBLE) IS NOT NULL) OR op = 'del' AS is_reset,
             CASE WHEN op = 'set' THEN TRY_CAST(value AS DOUBLE) WHEN op = 'del' THEN 0.0
                  WHEN op = 'decrby' THEN -amount ELSE amount END AS w,
             CASE WHEN (op = 'set' AND TRY_CAST(value AS DOUBLE) IS NOT NULL)
                       OR (op IN ('incrby', 'decrby', 'incrbyfloat') AND amount IS NOT NULL) THEN 1 ELSE 0 END AS p
      FROM c SEMI JOIN k ON k.key = c.key
      WHERE op IN ('set', 'del') OR (op IN ('incrby', 'decrby', 'incrbyfloat') AND amount IS NOT NULL)),
g AS (SELECT *, sum(CASE WHEN is_reset THEN 1 ELSE 0 END) OVER (PARTITION BY key ORDER BY seq) AS seg FROM r),
v AS (SELECT *, sum(CASE WHEN is_reset OR op <> 'set' THEN coalesce(w, 0) ELSE 0 END)
                  OVER (PARTITION BY key, seg ORDER BY seq) AS cv,
                sum(p) OVER (PARTITION BY key, seg ORDER BY seq) AS cp FROM g)"""

# DuckDB statement of counter_history.
COUNTER_HISTORY_SQL = f"""WITH {_COUNTER_ROWS},
a AS (SELECT seq, key, CASE WHEN cp > 0 THEN cv END AS value_after FROM v)
SELECT seq, key, lag(value_after) OVER (PARTITION BY key ORDER BY seq) AS value_before, value_after FROM a"""

# DuckDB statement of key_counters.
KEY_COUNTERS_SQL = f"""WITH {_C},
r AS (SELECT * FROM c WHERE op IN ('set', 'del') OR (op IN ('incrby', 'decrby', 'incrbyfloat') AND amount IS NOT NULL)),
d AS (SELECT key, max(seq) AS dseq FROM r WHERE op = 'del' GROUP BY key),
a AS (SELECT key, max(seq) AS aseq,
             arg_max(CASE WHEN op = 'set' THEN TRY_CAST(value AS DOUBLE) ELSE 0.0 END, seq) AS base
      FROM r WHERE op = 'del' OR (op = 'set' AND TRY_CAST(value AS DOUBLE) IS NOT NULL) GROUP BY key),
x AS (SELECT r.key,
             count(*) FILTER (WHERE op IN ('incrby', 'decrby', 'incrbyfloat') AND (dseq IS NULL OR seq > dseq)) AS live,
             sum(CASE WHEN op = 'decrby' THEN -amount ELSE amount END)
               FILTER (WHERE op IN ('incrby', 'decrby', 'incrbyfloat') AND (aseq IS NULL OR seq > aseq)) AS s,
             any_value(base) AS base
      FROM r LEFT JOIN d ON d.key = r.key LEFT JOIN a ON a.key = r.key GROUP BY r.key)
SELECT key, coalesce(base, 0.0) + coalesce(s, 0.0) AS value FROM x WHERE live > 0"""

# DuckDB statement of keys_alive_as_of at 2024-01-31 12:00 UTC: a recursive walk over each key's changes.
KEYS_ALIVE_AS_OF_SQL = f"""WITH RECURSIVE {_C},
e AS (SELECT key, op, value, ts, ttl_ms, row_number() OVER (PARTITION BY key ORDER BY seq) AS rn
      FROM c WHERE op IN ('set', 'del', 'expire', 'persist') AND ts <= TIMESTAMPTZ '2024-01-31 12:00:00+00'),
s(key, rn, alive, val, exp) AS (
  SELECT DISTINCT key, 0::BIGINT, false, NULL::VARCHAR, NULL::TIMESTAMPTZ FROM e
  UNION ALL
  SELECT e.key, e.rn,
         CASE WHEN e.op = 'set' THEN true WHEN e.op = 'del' THEN false
              WHEN NOT (s.alive AND (s.exp IS NULL OR s.exp > e.ts)) THEN false
              WHEN e.op = 'expire' AND e.ttl_ms <= 0 THEN false ELSE true END,
         CASE WHEN e.op = 'set' THEN e.value ELSE s.val END,
         CASE WHEN e.op = 'set' THEN (CASE WHEN e.ttl_ms > 0 THEN e.ts + to_milliseconds(e.ttl_ms) END)
              WHEN e.op = 'del' THEN NULL
              WHEN NOT (s.alive AND (s.exp IS NULL OR s.exp > e.ts)) THEN s.exp
              WHEN e.op = 'persist' THEN NULL
              WHEN e.op = 'expire' AND e.ttl_ms > 0 THEN e.ts + to_milliseconds(e.ttl_ms)
              ELSE s.exp END
  FROM s JOIN e ON e.key = s.key AND e.rn = s.rn + 1)
SELECT key, val AS value, exp AS expires_at,
       CAST((epoch_us(exp) - epoch_us(TIMESTAMPTZ '2024-01-31 12:00:00+00')) // 1000 AS BIGINT) AS remaining_ms
FROM s
WHERE rn = (SELECT max(rn) FROM e WHERE e.key = s.key)
  AND alive AND (exp IS NULL OR exp > TIMESTAMPTZ '2024-01-31 12:00:00+00')"""

# DuckDB statement of match_key_pattern with pattern 'session:00*'.
MATCH_KEY_PATTERN_SQL = """SELECT DISTINCT key FROM key_changes WHERE key GLOB 'session:00*'"""

# DuckDB statement of hash_field_maps: each field's changes, with its key's deletes, replayed in order.
HASH_FIELD_MAPS_SQL = f"""WITH RECURSIVE {_C},
f AS (SELECT DISTINCT key, field FROM c WHERE op IN ('hset', 'hdel', 'hincrby') AND field IS NOT NULL),
ev AS (SELECT key, field, seq, op, value, amount FROM c WHERE op IN ('hset', 'hdel', 'hincrby') AND field IS NOT NULL
       UNION ALL
       SELECT d.key, f.field, d.seq, 'del', NULL, NULL FROM c d JOIN f ON f.key = d.key WHERE d.op = 'del'),
e AS (SELECT *, row_number() OVER (PARTITION BY key, field ORDER BY seq) AS rn FROM ev),
s(key, field, rn, has, val) AS (
  SELECT key, field, 0::BIGINT, false, NULL::VARCHAR FROM f
  UNION ALL
  SELECT e.key, e.field, e.rn,
         CASE WHEN e.op = 'hset' THEN true WHEN e.op IN ('hdel', 'del') THEN false ELSE s.has OR e.amount IS NOT NULL END,
         CASE WHEN e.op = 'hset' THEN e.value WHEN e.op IN ('hdel', 'del') THEN NULL
              WHEN e.amount IS NULL THEN s.val
              WHEN NOT s.has THEN CAST(CAST(e.amount AS BIGINT) AS VARCHAR)
              WHEN regexp_full_match(s.val, '-?[0-9]+') THEN CAST(CAST(s.val AS BIGINT) + CAST(e.amount AS BIGINT) AS VARCHAR)
              ELSE s.val END
  FROM s JOIN e ON e.key = s.key AND e.field = s.field AND e.rn = s.rn + 1),
fin AS (SELECT key, field, val FROM s
        WHERE rn = (SELECT max(rn) FROM e WHERE e.key = s.key AND e.field = s.field) AND has)
SELECT key, field, val AS value, CAST(count(*) OVER (PARTITION BY key) AS INTEGER) AS n_fields FROM fin"""

# DuckDB statement of bitmap_cohorts.
BITMAP_COHORTS_SQL = f"""WITH {_C},
k AS (SELECT DISTINCT key FROM c WHERE op = 'setbit'),
b AS (SELECT key, CAST(member AS BIGINT) AS pos, arg_max(value, seq) AS bit FROM c
      WHERE op = 'setbit' AND regexp_full_match(member, '[0-9]+') AND value IN ('0', '1')
        AND TRY_CAST(member AS BIGINT) IS NOT NULL
      GROUP BY key, CAST(member AS BIGINT)),
o AS (SELECT * FROM b WHERE bit = '1'),
p AS (SELECT pos, count(*) AS n FROM o GROUP BY pos)
SELECT k.key, count(o.pos) AS bits, min(o.pos) AS first_bit FROM k LEFT JOIN o ON o.key = k.key GROUP BY k.key
UNION ALL SELECT '*any*', count(*), min(pos) FROM p
UNION ALL SELECT '*all*', count(*), min(pos) FROM p WHERE n = (SELECT count(*) FROM k)"""

# DuckDB statement of ordered_lists.
ORDERED_LISTS_SQL = f"""WITH {_C},
d AS (SELECT key, max(seq) AS dseq FROM c WHERE op = 'del' GROUP BY key),
p AS (SELECT c.key, c.seq, c.op, c.value FROM c LEFT JOIN d ON d.key = c.key
      WHERE op IN ('lpush', 'rpush') AND (dseq IS NULL OR c.seq > dseq))
SELECT key, row_number() OVER (PARTITION BY key ORDER BY CASE WHEN op = 'lpush' THEN 0 ELSE 1 END,
                                          CASE WHEN op = 'lpush' THEN -seq ELSE seq END) - 1 AS pos,
       value, count(*) OVER (PARTITION BY key) AS length FROM p"""

# DuckDB statement of fan_out_messages: subscriptions in force before each publish, counted directly.
FAN_OUT_MESSAGES_SQL = f"""WITH {_C},
pub AS (SELECT seq, key FROM c WHERE op = 'publish'),
sub AS (SELECT seq, key, member, op FROM c WHERE op IN ('subscribe', 'unsubscribe') AND member IS NOT NULL),
last_sub AS (SELECT pub.seq, sub.member, arg_max(sub.op, sub.seq) AS lop
             FROM pub JOIN sub ON sub.key = pub.key AND sub.seq < pub.seq GROUP BY pub.seq, sub.member),
ch AS (SELECT seq, count(*) AS n FROM last_sub WHERE lop = 'subscribe' GROUP BY seq),
ps AS (SELECT key AS pattern, member, min(seq) AS s0 FROM c WHERE op = 'psubscribe' AND member IS NOT NULL
       GROUP BY key, member),
pt AS (SELECT pub.seq, count(*) AS n FROM pub JOIN ps ON pub.key GLOB ps.pattern AND ps.s0 < pub.seq GROUP BY pub.seq)
SELECT pub.seq, pub.key, coalesce(ch.n, 0) + coalesce(pt.n, 0) AS receivers
FROM pub LEFT JOIN ch ON ch.seq = pub.seq LEFT JOIN pt ON pt.seq = pub.seq"""


def list_tails(spark: SparkSession, root: str, start: int = -3, end: int = -1) -> DataFrame:
    """The last three elements of every list (any window with negative or positive bounds)."""
    return K.list_slice(K.list_contents(_changes(spark, root)), start, end)


def board_rank_window(spark: SparkSession, root: str, start: int = 10, end: int = 19) -> DataFrame:
    """Members ranked 11th to 20th from the top of every scored set."""
    return K.rank_slice(K.scores(_changes(spark, root), with_count=False), start, end, desc=True)


def board_score_intersection(spark: SparkSession, root: str,
                             weights: tuple[tuple[str, float], ...] = ((GLOBAL_BOARD, 2.0),
                                                                        ("board:00000000", 1.0),
                                                                        ("board:00000001", 1.0))) -> DataFrame:
    """Members on every one of three boards, with their best weighted score."""
    table = dict(weights)
    scores = K.scores(_changes(spark, root).where(F.col("key").isin(*table)), with_count=False)
    return K.combine_selected(scores, table, how="inter", aggregate="max")


def bitmap_parity(spark: SparkSession, root: str) -> DataFrame:
    """Positions at 1 in an odd number of bitmaps (their XOR), and the first such position."""
    return K.bitmap_parity(_changes(spark, root))


# DuckDB statement of list_tails.
LIST_TAILS_SQL = f"""WITH l AS ({ORDERED_LISTS_SQL})
SELECT * FROM l WHERE pos >= greatest(length - 3, 0) AND pos <= length - 1"""

# DuckDB statement of board_rank_window.
BOARD_RANK_WINDOW_SQL = f"""WITH {_SCORES},
r AS (SELECT key, member, score, row_number() OVER (PARTITION BY key ORDER BY score DESC, member DESC) - 1 AS rank
      FROM scores)
SELECT * FROM r WHERE rank BETWEEN 10 AND 19"""

# DuckDB statement of board_score_intersection.
BOARD_SCORE_INTERSECTION_SQL = f"""WITH {_SCORES}
SELECT member, max(CASE key WHEN 'board:global' THEN 2.0 ELSE 1.0 END * score) AS score, count(*) AS n_keys
FROM scores WHERE key IN ('board:global', 'board:00000000', 'board:00000001')
GROUP BY member HAVING count(*) = 3"""

# DuckDB statement of bitmap_parity.
BITMAP_PARITY_SQL = f"""WITH {_C},
b AS (SELECT key, CAST(member AS BIGINT) AS pos, arg_max(value, seq) AS bit FROM c
      WHERE op = 'setbit' AND regexp_full_match(member, '[0-9]+') AND value IN ('0', '1')
        AND TRY_CAST(member AS BIGINT) IS NOT NULL
      GROUP BY key, CAST(member AS BIGINT)),
p AS (SELECT pos FROM b WHERE bit = '1' GROUP BY pos HAVING count(*) % 2 = 1)
SELECT count(*) AS bits, min(pos) AS first_bit FROM p"""


def board_members_tagged(spark: SparkSession, root: str, board: str = GLOBAL_BOARD,
                         tag_set: str = "tags:global") -> DataFrame:
    """Every member of ``board`` tested for membership in ``tag_set``."""
    changes = _changes(spark, root)
    probes = K.scores(changes.where(F.col("key") == board), with_count=False).select(F.lit(tag_set).alias("key"), "member")
    tagged = K.set_members(changes.where(F.col("key") == tag_set), with_size=False)
    return K.membership(tagged, probes)


# DuckDB statement of board_members_tagged.
BOARD_MEMBERS_TAGGED_SQL = f"""WITH {_SCORES}, {_SETS.replace(_C + ',', '')}
SELECT 'tags:global' AS key, s.member,
       EXISTS (SELECT 1 FROM sets t WHERE t.key = 'tags:global' AND t.member = s.member) AS is_member
FROM scores s WHERE s.key = 'board:global'"""


def board_score_page(spark: SparkSession, root: str, lo: float = 100.0, hi: float = 500.0, offset: int = 5,
                     count: int = 10) -> DataFrame:
    """The second page (after the first five) of ten members per scored set in a score range, highest first."""
    return K.score_page(K.scores(_changes(spark, root), with_count=False), lo, hi, offset, count, desc=True)


# DuckDB statement of board_score_page.
BOARD_SCORE_PAGE_SQL = f"""WITH {_SCORES},
r AS (SELECT key, member, score, row_number() OVER (PARTITION BY key ORDER BY score DESC, member DESC) - 1 AS pos
      FROM scores WHERE score BETWEEN 100 AND 500)
SELECT * FROM r WHERE pos >= 5 AND pos < 15"""


def board_members_lex_range(spark: SparkSession, root: str, lo: str = "[user:1", hi: str = "(user:2") -> DataFrame:
    """Members of every scored set from ``user:1`` up to but not including ``user:2``, in member order."""
    return K.lex_range(K.scores(_changes(spark, root).where(F.col("key").startswith("board:")), with_count=False), lo, hi)


# DuckDB statement of board_members_lex_range.
BOARD_MEMBERS_LEX_RANGE_SQL = f"""WITH {_SCORES},
q AS (SELECT key, member, score FROM scores WHERE starts_with(key, 'board:') AND member >= 'user:1' AND member < 'user:2')
SELECT key, member, score, row_number() OVER (PARTITION BY key ORDER BY member) - 1 AS pos FROM q"""


def value_history(spark: SparkSession, root: str) -> DataFrame:
    """Value of each string key just before and just after every set, conditional set and delete."""
    return K.value_history(_changes(spark, root))


# DuckDB statement of value_history: each key's changes replayed in order by a recursive walk.
VALUE_HISTORY_SQL = f"""WITH RECURSIVE {_C},
e AS (SELECT seq, key, op, value, row_number() OVER (PARTITION BY key ORDER BY seq) AS rn
      FROM c WHERE op IN ('set', 'setnx', 'setxx', 'del')),
s(key, rn, seq, op, held_b, val_b, held, val) AS (
  SELECT DISTINCT key, 0::BIGINT, NULL::BIGINT, NULL::VARCHAR, false, NULL::VARCHAR, false, NULL::VARCHAR FROM e
  UNION ALL
  SELECT e.key, e.rn, e.seq, e.op, s.held, s.val,
         CASE WHEN e.op = 'set' THEN true WHEN e.op = 'del' THEN false WHEN e.op = 'setnx' THEN true ELSE s.held END,
         CASE WHEN e.op = 'set' THEN e.value WHEN e.op = 'del' THEN NULL
              WHEN e.op = 'setnx' AND NOT s.held THEN e.value WHEN e.op = 'setxx' AND s.held THEN e.value
              ELSE s.val END
  FROM s JOIN e ON e.key = s.key AND e.rn = s.rn + 1)
SELECT seq, key, op, CASE WHEN held_b THEN val_b END AS value_before, held_b AS held_before,
       CASE WHEN held THEN val END AS value_after, held AS held_after
FROM s WHERE rn > 0"""


def profiles_by_counter(spark: SparkSession, root: str) -> DataFrame:
    """Every profile id ranked by the counter of the same id, highest first, with its session value.

    The ids are the suffixes of the ``profile:`` keys; the weight is ``counter:<id>`` and the
    looked-up value ``session:<id>``, as a sort by external keys would do.
    """
    changes = _changes(spark, root)
    items = changes.where(F.col("key").startswith("profile:")).select(
        F.lit("profile").alias("key"), F.substring_index("key", ":", -1).alias("item")).distinct()
    values = K.latest_values(changes.where(F.col("key").startswith("session:")))
    counts = K.counters(changes.where(F.col("key").startswith("counter:"))).select(
        "key", F.col("value").cast("string").alias("value"))
    return K.sort_by_lookup(items, values.unionByName(counts), "counter:*", ["session:*", "#"], desc=True)


# DuckDB statement of profiles_by_counter.
PROFILES_BY_COUNTER_SQL = f"""WITH cnt AS ({KEY_COUNTERS_SQL}), val AS ({LATEST_KEY_STATE_SQL}),
items AS (SELECT DISTINCT 'profile' AS key, split_part(key, ':', -1) AS item FROM key_changes
          WHERE starts_with(key, 'profile:')),
w AS (SELECT items.key, items.item, coalesce(cnt.value, 0.0) AS weight, v.value AS get_0, items.item AS get_1
      FROM items LEFT JOIN cnt ON cnt.key = 'counter:' || items.item
      LEFT JOIN val v ON v.key = 'session:' || items.item AND starts_with(v.key, 'session:'))
SELECT key, item, weight, get_0, get_1, row_number() OVER (PARTITION BY key ORDER BY weight DESC, item DESC) - 1 AS pos
FROM w"""


def bitmap_range_bits(spark: SparkSession, root: str, first_byte: int = 1000, last_byte: int = 9999) -> DataFrame:
    """Bits at 1 within a range of bytes of every bitmap, and the first position there at 1 and at 0."""
    return K.bitmap_range(_changes(spark, root), first_byte, last_byte)


def match_collection_elements(spark: SparkSession, root: str, member_pattern: str = "user:1*5", field_pattern: str = "[ln]*") -> DataFrame:
    """Set members, scored members and hash fields that match a wildcard pattern."""
    return K.matching_elements(_changes(spark, root), member_pattern, field_pattern)


# DuckDB statement of bitmap_range_bits: every position of the range is listed and looked up.
BITMAP_RANGE_BITS_SQL = f"""WITH {_C},
k AS (SELECT DISTINCT key FROM c WHERE op = 'setbit'),
b AS (SELECT key, CAST(member AS BIGINT) AS pos, arg_max(value, seq) AS bit FROM c
      WHERE op = 'setbit' AND regexp_full_match(member, '[0-9]+') AND value IN ('0', '1')
        AND TRY_CAST(member AS BIGINT) IS NOT NULL GROUP BY key, CAST(member AS BIGINT)),
o AS (SELECT key, pos FROM b WHERE bit = '1' AND pos BETWEEN 8000 AND 79999),
every AS (SELECT key, pos FROM o UNION ALL SELECT '*any*', pos FROM o GROUP BY pos
          UNION ALL SELECT '*all*', pos FROM o GROUP BY pos HAVING count(*) = (SELECT count(*) FROM k)),
names AS (SELECT key FROM k UNION ALL VALUES ('*any*'), ('*all*')),
clear AS (SELECT n.key, min(r.pos) AS pos FROM names n CROSS JOIN (SELECT unnest(range(8000, 80000)) AS pos) r
          ANTI JOIN every e ON e.key = n.key AND e.pos = r.pos GROUP BY n.key)
SELECT n.key, count(e.pos) AS bits, min(e.pos) AS first_set, any_value(c.pos) AS first_clear
FROM names n LEFT JOIN every e ON e.key = n.key LEFT JOIN clear c ON c.key = n.key GROUP BY n.key"""

# DuckDB statement of match_collection_elements.
MATCH_COLLECTION_ELEMENTS_SQL = f"""
SELECT 'set' AS kind, key, member AS element, NULL AS value, NULL AS score FROM ({SET_MEMBERS_SQL}) WHERE member GLOB 'user:1*5'
UNION ALL SELECT 'scored', key, member, NULL, score FROM ({SORTED_SET_SCORES_SQL}) WHERE member GLOB 'user:1*5'
UNION ALL SELECT 'hash', key, field, value, NULL FROM ({HASH_FIELD_MAPS_SQL}) WHERE field GLOB '[ln]*'"""
