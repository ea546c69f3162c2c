"""Hold-out metrics over any scored table.

Every metric is an aggregate over a table with a 0/1 ``label`` and a ``score``
(probability), with predictions ``score > threshold``.  Nothing is collected:
each metric is a small DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

THRESHOLD = 0.5
# Ranges of equal width that scores from 0 to 1 are cut into.
SCORE_RANGES = 1 << 16
CLASS_NAMES = ("Not Winner", "Winner")


def with_prediction(scored: DataFrame, score: str = "score", threshold: float = THRESHOLD) -> DataFrame:
    return scored.withColumn("prediction", (F.col(score) > F.lit(threshold)).cast("int"))


def accuracy(scored: DataFrame, label: str = "is_winner", score: str = "score") -> DataFrame:
    """rows, correct and their share (null with no rows)."""
    p = with_prediction(scored, score)
    out = p.agg(F.count(F.lit(1)).alias("rows"),
                F.coalesce(F.sum((F.col("prediction") == F.col(label)).cast("long")), F.lit(0))
                .alias("correct"))
    return out.select(F.col("rows").cast("long"), F.col("correct").cast("long"),
                      F.try_divide(F.col("correct").cast("double"), F.col("rows").cast("double"))
                      .alias("accuracy"))


def _confusion_counts(scored: DataFrame, label: str, score: str) -> DataFrame:
    p = with_prediction(scored, score)
    y = F.col(label) == 1
    yhat = F.col("prediction") == 1

    def n(cond):
        return F.coalesce(F.sum(cond.cast("long")), F.lit(0)).alias

    return p.agg(n(y & yhat)("tp"), n(~y & yhat)("fp"), n(y & ~yhat)("fn"), n(~y & ~yhat)("tn"))


def confusion_matrix(scored: DataFrame, label: str = "is_winner", score: str = "score") -> DataFrame:
    """Exactly four rows, one per (true label, predicted label)."""
    c = _confusion_counts(scored, label, score)
    def cell(y, yhat, count):
        return F.struct(F.lit(y).alias("is_winner"), F.lit(yhat).alias("prediction"),
                        F.col(count).alias("rows"))

    cells = F.array(cell(0, 0, "tn"), cell(0, 1, "fp"), cell(1, 0, "fn"), cell(1, 1, "tp"))
    return c.select(F.inline(cells)).select(
        F.col("is_winner").cast("int"), F.col("prediction").cast("int"), F.col("rows").cast("long"))


def _ratio(a, b):
    """a / b, with 0/0 (and any division by zero) giving 0."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def classification_report(scored: DataFrame, label: str = "is_winner", score: str = "score") -> DataFrame:
    """Precision, recall, F-score and support per class, with macro and weighted means."""
    c = _confusion_counts(scored, label, score)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    prec1, rec1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    prec0, rec0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    sup1, sup0 = tp + fn, tn + fp
    per_class = c.select(
        prec0.alias("p0"), rec0.alias("r0"), sup0.alias("s0"),
        prec1.alias("p1"), rec1.alias("r1"), sup1.alias("s1"))
    def f1(p, r):
        return _ratio(F.lit(2.0) * p * r, p + r)

    with_f = per_class.withColumns({"f0": f1(F.col("p0"), F.col("r0")),
                                    "f1": f1(F.col("p1"), F.col("r1"))})
    total = F.col("s0") + F.col("s1")
    w0, w1 = _ratio(F.col("s0"), total), _ratio(F.col("s1"), total)

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("label"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("long").alias("support"))

    rows = F.array(
        row(CLASS_NAMES[0], F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row(CLASS_NAMES[1], F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, total),
        row("weighted avg", w0 * F.col("p0") + w1 * F.col("p1"), w0 * F.col("r0") + w1 * F.col("r1"),
            w0 * F.col("f0") + w1 * F.col("f1"), total),
    )
    return with_f.select(F.inline(rows))


def _range_of(score: str, ranges: int) -> Column:
    """The range that a score lies in; scores outside 0 to 1 join the outermost ones."""
    return F.least(F.greatest(F.floor(F.col(score) * ranges), F.lit(0)), F.lit(ranges - 1))


def _area(per_range: DataFrame, group: list[str], *more: Column) -> DataFrame:
    """Winners, non-winners and ROC area from their numbers in each range of scores.

    ``twice`` of a range is twice the number of its own (winner, non-winner)
    pairs in which the winner scores higher, equal scores counting one half.  To
    these come the pairs with non-winners of lower ranges.  The list of ranges is
    bounded, whatever the number of scores.
    """
    ranges = F.sort_array(F.collect_list(F.struct("range", "pos", "neg", "twice")))
    start = F.struct(F.lit(0.0).alias("below"), F.lit(0.0).alias("twice"))

    def add(sums, r):
        return F.struct((sums["below"] + r["neg"]).alias("below"),
                        (sums["twice"] + r["twice"] + F.lit(2.0) * r["pos"] * sums["below"]).alias("twice"))

    totals = per_range.groupBy(*group).agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("negatives"),
        F.aggregate(ranges, start, add)["twice"].alias("twice"), *more)
    p, n = F.col("positives"), F.col("negatives")
    area = F.when((p > 0) & (n > 0), F.col("twice") / (F.lit(2.0) * p * n))
    return totals.withColumn("roc_auc", area).drop("twice")


def _exact_ranges(scored: DataFrame, group: list[str], label: str, score: str) -> DataFrame:
    """Counts per range of scores, with pairs inside a range counted exactly.

    Rows are first added up per distinct score; a window then runs over the
    distinct scores of one range only.
    """
    y = F.col(label) == 1
    hit = (F.col(score) > F.lit(THRESHOLD)).cast("int") == F.col(label)
    per_score = (scored.groupBy(*group, F.col(score).alias("s"))
                 .agg(F.sum(y.cast("long")).alias("pos"), F.sum((~y).cast("long")).alias("neg"),
                      F.sum(hit.cast("long")).alias("hits"))
                 .withColumn("range", _range_of("s", SCORE_RANGES)))
    lower = Window.partitionBy(*group, "range").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("neg").over(lower), F.lit(0))
    return per_score.withColumn("below", below).groupBy(*group, "range").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.sum("hits").alias("hits"),
        F.sum(F.col("pos") * (F.lit(2.0) * F.col("below") + F.col("neg"))).alias("twice"))


def roc_auc(scored: DataFrame, label: str = "is_winner", score: str = "score") -> DataFrame:
    """Exact pooled ROC area: P(winner scores higher), ties counting one half; null without both classes."""
    return _area(_exact_ranges(scored, [], label, score), [])


def roc_auc_binned(scored: DataFrame, label: str = "is_winner", score: str = "score",
                   bins: int = SCORE_RANGES) -> DataFrame:
    """Approximate ROC area from a fixed histogram of scores in [0, 1].

    Pairs in different bins are ordered exactly; pairs sharing a bin count one
    half, so the error is at most half the share of pairs that share a bin.
    Work is one map-side-combined aggregate to ``bins`` rows, whatever the number
    of scored rows.
    """
    y = F.col(label) == 1
    hist = scored.groupBy(_range_of(score, bins).alias("range")).agg(
        F.sum(y.cast("long")).alias("pos"), F.sum((~y).cast("long")).alias("neg"))
    return _area(hist.withColumn("twice", F.col("pos") * F.col("neg").cast("double")), [])


def scores_by_group(scored: DataFrame, group: list[str], label: str = "is_winner",
                    score: str = "score") -> DataFrame:
    """Per group: rows, winners, accuracy and exact ROC area (null without both classes)."""
    totals = _area(_exact_ranges(scored, group, label, score), group, F.sum("hits").alias("correct"))
    rows = F.col("positives") + F.col("negatives")
    return totals.select(*group, rows.cast("long").alias("rows"), F.col("positives").alias("winners"),
                         (F.col("correct") / rows).alias("accuracy"), "roc_auc")


# --- Expected results as DuckDB SQL ------------------------------------------
# The held-out rows scored by the fixed stand-in score
# (form + 11) / (form + 11 + 13 * max(grid, 1)), predicted positive above 0.5.


def _standin_cte() -> str:
    from paddock.operators.split import SPLIT_CTE_SQL
    return f"""{SPLIT_CTE_SQL},
scored AS (
  SELECT *, (driver_form_points + 11.0)
            / (driver_form_points + 11.0 + 13.0 * greatest(grid, 1)) AS score
  FROM split_rows WHERE split = 'test'
),
predicted AS (SELECT *, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS prediction FROM scored)"""


STANDIN_CTE_SQL = _standin_cte()

HOLDOUT_ACCURACY_SQL = f"""WITH {STANDIN_CTE_SQL}
SELECT CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE prediction = is_winner) AS BIGINT) AS correct,
       CASE WHEN COUNT(*) > 0 THEN COUNT(*) FILTER (WHERE prediction = is_winner) * 1.0 / COUNT(*)
       END AS accuracy
FROM predicted"""

HOLDOUT_ROC_AUC_SQL = f"""WITH {STANDIN_CTE_SQL},
per_score AS (
  SELECT score, SUM(is_winner) AS pos, SUM(1 - is_winner) AS neg FROM scored GROUP BY score
),
below AS (
  SELECT *, COALESCE(SUM(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING
                                    AND 1 PRECEDING), 0) AS neg_below
  FROM per_score
)
SELECT CAST(SUM(pos) AS BIGINT) AS positives, CAST(SUM(neg) AS BIGINT) AS negatives,
       CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0
            THEN SUM(pos * (neg_below + neg / 2.0)) / (SUM(pos) * SUM(neg)) END AS roc_auc
FROM below"""

CONFUSION_MATRIX_SQL = f"""WITH {STANDIN_CTE_SQL},
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) c(is_winner, prediction))
SELECT c.is_winner, c.prediction,
       CAST((SELECT COUNT(*) FROM predicted p
             WHERE p.is_winner = c.is_winner AND p.prediction = c.prediction) AS BIGINT) AS rows
FROM cells c"""

CLASSIFICATION_REPORT_SQL = f"""WITH {STANDIN_CTE_SQL},
counts AS (
  SELECT COUNT(*) FILTER (WHERE is_winner = 1 AND prediction = 1) * 1.0 AS tp,
         COUNT(*) FILTER (WHERE is_winner = 0 AND prediction = 1) * 1.0 AS fp,
         COUNT(*) FILTER (WHERE is_winner = 1 AND prediction = 0) * 1.0 AS fn,
         COUNT(*) FILTER (WHERE is_winner = 0 AND prediction = 0) * 1.0 AS tn
  FROM predicted
),
per_class AS (
  SELECT CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0,
         CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0, tn + fp AS s0,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1, tp + fn AS s1
  FROM counts
),
with_f AS (
  SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0,
            CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1,
            s0 + s1 AS n
  FROM per_class
)
SELECT 'Not Winner' AS label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support
FROM with_f
UNION ALL SELECT 'Winner', p1, r1, f1, CAST(s1 AS BIGINT) FROM with_f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM with_f
UNION ALL SELECT 'weighted avg',
  CASE WHEN n > 0 THEN (s0 * p0 + s1 * p1) / n ELSE 0 END,
  CASE WHEN n > 0 THEN (s0 * r0 + s1 * r1) / n ELSE 0 END,
  CASE WHEN n > 0 THEN (s0 * f0 + s1 * f1) / n ELSE 0 END, CAST(n AS BIGINT) FROM with_f"""
