"""Typo-level duplicate detection as an exact, blocked self-join.

A pair of rows is a fuzzy duplicate when every field passes the typo rule (see
``scrubkit.functions.similarity``) and at least one field differs.  The pair
set is exact; no pair is missed or sampled away.

Plan, all in Spark:

1. Normalise every field (render as text, lower-case, strip) and collapse rows
   with equal normalised tuples into one tuple keyed by a SHA-256 of the tuple.
   Rows of one tuple never pair with each other (their mean score is 1), so the
   join runs over distinct tuples and is expanded to row ids at the end.
   The collapse is a partial (map-side) aggregation, so a hot tuple shrinks to
   one row per map task before the shuffle.
2. Block without loss: a passing pair must have the same null pattern and the
   same ordered digit runs in every field, so tuples are equi-joined on a hash
   of that signature (rechecked after the join) plus any ``exact_cols``.
   Large blocks are split across tasks by adaptive skew-join handling.
3. Filter cheaply in the JVM: ``2*min(|a|,|b|) >= t*(|a|+|b|)`` and
   ``levenshtein(a, b) <= (1-t)*(|a|+|b|)`` are necessary for a pass.
4. Score the survivors exactly (LCS ratio) and keep pairs whose lowest field
   score reaches the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrubkit.functions.columns import qcol, render_text
from scrubkit.functions.similarity import field_veto, lcs_ratios, normalized_field, pass_expr, score_expr
from scrubkit.functions.text import digit_runs

_EPS = 1e-9


def normalized_fields(df: DataFrame, id_col: str, fields: Sequence[str]) -> DataFrame:
    """``_id`` plus ``_v``: the fields rendered as text, lower-cased and stripped, as one array."""
    return df.select(
        qcol(id_col).alias("_id"),
        F.array(*[normalized_field(render_text(qcol(f), df.schema[f].dataType)) for f in fields]).alias("_v"),
    )


def _digit_key(x: Column) -> Column:
    return F.coalesce(F.array_join(digit_runs(x), " "), F.lit("\u0001"))


def _cheap_ok(a: Column, b: Column, threshold: float) -> Column:
    """Necessary conditions for a field to pass, all in the JVM; equal or both-null fields pass."""
    la, lb = F.length(a), F.length(b)
    budget = F.floor((1.0 - threshold) * (la + lb) + _EPS)
    length_ok = 2 * F.least(la, lb) >= threshold * (la + lb) - _EPS
    return F.coalesce(a == b, F.lit(False)) | (a.isNull() & b.isNull()) | (
        a.isNotNull() & b.isNotNull() & length_ok & (F.levenshtein(a, b) <= budget)
    )


def _ratio_inputs(lv: Column, rv: Column) -> tuple[Column, Column]:
    """Keep only differing non-null fields for the LCS; others go to the UDF as nulls."""
    need = lambda a, b: a.isNotNull() & b.isNotNull() & (a != b)
    return (F.zip_with(lv, rv, lambda a, b: F.when(need(a, b), a)),
            F.zip_with(lv, rv, lambda a, b: F.when(need(a, b), b)))


def _scores(lv: Column, rv: Column, ratios: Column, k: int) -> Column:
    return F.transform(
        F.sequence(F.lit(0), F.lit(k - 1)),
        lambda i: score_expr(lv[i], rv[i], ratios[i]),
    )


def _tuple_rows(df: DataFrame, id_col: str, fields: Sequence[str], exact_cols: Sequence[str] = ()) -> DataFrame:
    """``_id``, the normalised compared fields ``_v`` and the normalised pinned columns ``_x`` that are not among them."""
    pinned = [c for c in exact_cols if c not in fields]
    norm, k = normalized_fields(df, id_col, [*fields, *pinned]), len(fields)
    return norm.select("_id", F.slice("_v", 1, k).alias("_v"),
                       F.slice("_v", k + 1, len(pinned)).alias("_x") if pinned else F.array().cast("array<string>").alias("_x"))


def distinct_tuples(df: DataFrame, id_col: str, fields: Sequence[str], exact_cols: Sequence[str] = ()) -> DataFrame:
    """Distinct normalised tuples of ``fields``, each with its lowest id ``_tid`` and its blocking key.

    The aggregation combines map-side, so a tuple repeated by many rows shrinks before the shuffle.
    """
    if not fields:
        raise ValueError("fuzzy matching needs at least one field")
    pin_idx = [list(fields).index(c) for c in exact_cols if c in fields]
    pins = F.array(*[F.col("_v")[i] for i in pin_idx]) if pin_idx else F.array().cast("array<string>")
    sig = F.concat_ws(
        "\u0002",
        F.array_join(F.transform("_v", _digit_key), "\u0003"),
        F.array_join(F.transform(F.concat(pins, "_x"), lambda x: F.coalesce(x, F.lit("\u0001"))), "\u0003"),
    )
    return (_tuple_rows(df, id_col, fields, exact_cols).groupBy("_v", "_x").agg(F.min("_id").alias("_tid"))
            .withColumn("_sig", sig).withColumn("_blk", F.xxhash64("_sig")))


def link_tuples(left: DataFrame, right: DataFrame, k: int, threshold: float, allowed: Column) -> DataFrame:
    """Pairs of distinct tuples of ``k`` fields, one from each side, whose fields all pass at ``threshold``.

    ``allowed`` is a condition on the ids ``l_tid`` and ``r_tid``.  Returns
    ``_ka, _kb`` (the ids), the tuples, ``scores``, ``similarity`` (their mean)
    and ``min_score``.
    """
    left = left.select(*[F.col(c).alias("l" + c) for c in left.columns])
    right = right.select(*[F.col(c).alias("r" + c) for c in right.columns])
    cheap = F.forall(F.zip_with("l_v", "r_v", lambda a, b: _cheap_ok(a, b, threshold)), lambda x: x)
    cand = left.join(right, (F.col("l_blk") == F.col("r_blk")) & (F.col("l_sig") == F.col("r_sig")) & allowed & cheap)
    la, ra = _ratio_inputs(F.col("l_v"), F.col("r_v"))
    cand = cand.select("l_tid", "r_tid", "l_v", "r_v", "l_x", "r_x", lcs_ratios(la, ra).alias("_ratios"))
    scored = cand.select(
        F.col("l_tid").alias("_ka"),
        F.col("r_tid").alias("_kb"),
        F.col("l_v").alias("_va"), F.col("r_v").alias("_vb"), F.col("l_x").alias("_xa"), F.col("r_x").alias("_xb"),
        _scores(F.col("l_v"), F.col("r_v"), F.col("_ratios"), k).alias("scores"),
    )
    return scored.select(
        "*",
        (F.aggregate("scores", F.lit(0.0), lambda acc, x: acc + x) / F.lit(float(k))).alias("similarity"),
        F.array_min("scores").alias("min_score"),
    ).where(F.col("min_score") >= F.lit(threshold))


def scored_tuple_pairs(
    df: DataFrame,
    id_col: str,
    fields: Sequence[str],
    threshold: float = 0.8,
    exact_cols: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Candidate tuple pairs that pass at ``threshold``, with exact field scores.

    Returns ``(pairs, members)``: pairs as ``link_tuples`` gives them; members
    maps each row ``_id`` to its tuple id ``_k`` (the tuple's lowest row id).
    """
    tuples = distinct_tuples(df, id_col, fields, exact_cols)
    members = _tuple_rows(df, id_col, fields, exact_cols).join(tuples.select("_v", "_x", F.col("_tid").alias("_k")), ["_v", "_x"]).select("_id", "_k")
    return link_tuples(tuples, tuples, len(fields), threshold, F.col("l_tid") < F.col("r_tid")), members


def best_matches(records: DataFrame, record_id: str, others: DataFrame, other_id: str, fields: Sequence[str], threshold: float = 0.8) -> DataFrame:
    """``other_id``, ``match_id``, ``similarity``: for every row of ``others`` that matches some record, the most similar one.

    Two rows match when every field passes at ``threshold``, equal fields
    included.  Means closer than 1e-9 are ties, which the lowest ``record_id``
    wins.  Both sides are compared as distinct tuples, so repeated rows cost one
    comparison; of equal records only the lowest id can win.
    """
    links = link_tuples(distinct_tuples(records, record_id, fields), distinct_tuples(others, other_id, fields), len(fields), threshold, F.lit(True))
    top = F.max("similarity").over(Window.partitionBy("_kb"))
    best = (links.select("_ka", "_kb", F.col("_vb").alias("_v"), "similarity").withColumn("_top", top).where(F.col("similarity") > F.col("_top") - _EPS)
            .groupBy("_v").agg(F.min(F.struct("_ka", "similarity")).alias("_best")))
    rows = _tuple_rows(others, other_id, fields).join(best, "_v")
    return rows.select(F.col("_id").alias(other_id), F.col("_best._ka").alias("match_id"), F.col("_best.similarity").alias("similarity"))


def linked_classes(df: DataFrame, id_col: str, fields: Sequence[str], threshold: float, work_dir: str, exact_cols: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """The row pairs of ``fuzzy_pairs`` without spelling them out: linked classes of equal rows, and the classes' members.

    Pairs have the classes ``_ka`` and ``_kb`` (their lowest ids) and their ``similarity``; members map
    each row ``_id`` to its class ``_k``.  Both are written once under ``work_dir`` and grow with
    the rows, where the pairs of rows grow with the square of a class.
    """
    from scrubkit.sources.tables import cut_lineage

    tuples = distinct_tuples(df, id_col, fields, exact_cols)
    # Without digits in the fields all tuples are compared with each other, which has to be spread over the cores.
    spread = tuples.repartition(df.sparkSession.sparkContext.defaultParallelism)
    pairs = link_tuples(spread, tuples, len(fields), threshold, F.col("l_tid") < F.col("r_tid"))
    pairs = cut_lineage(pairs.where(F.col("similarity") < 1.0), f"{work_dir}/pairs")
    return pairs, cut_lineage(class_members(df, id_col, fields, pairs, exact_cols), f"{work_dir}/members")


def class_members(df: DataFrame, id_col: str, fields: Sequence[str], pairs: DataFrame, exact_cols: Sequence[str] = ()) -> DataFrame:
    """``_id, _k`` for the rows of all classes that stand in ``pairs``."""
    lookup = (pairs.select(F.col("_ka").alias("_k"), F.col("_va").alias("_v"), F.col("_xa").alias("_x"))
              .unionByName(pairs.select(F.col("_kb").alias("_k"), F.col("_vb").alias("_v"), F.col("_xb").alias("_x")))
              .dropDuplicates(["_k"]))
    return _tuple_rows(df, id_col, fields, exact_cols).join(lookup, ["_v", "_x"]).select("_id", "_k")


def _partners(pairs: DataFrame) -> DataFrame:
    way = lambda a, b: F.struct(F.col(a).alias("_k"), F.col(b).alias("_o"), "similarity")
    return pairs.select(F.inline(F.array(way("_ka", "_kb"), way("_kb", "_ka"))))


def count_row_pairs(pairs: DataFrame, members: DataFrame) -> int:
    """How many pairs of rows the linked classes stand for."""
    sizes = members.groupBy("_k").agg(F.count(F.lit(1)).alias("n"))
    a, b = (sizes.select(F.col("_k").alias(k), F.col("n").alias(n)) for k, n in (("_ka", "na"), ("_kb", "nb")))
    return pairs.join(a, "_ka").join(b, "_kb").agg(F.coalesce(F.sum(F.col("na") * F.col("nb")), F.lit(0))).first()[0]


def rows_with_partner(pairs: DataFrame, members: DataFrame, earlier: bool) -> DataFrame:
    """``_id`` of every row with a fuzzy duplicate that comes before it, or after it if not ``earlier``."""
    end = F.min if earlier else F.max
    ends = members.groupBy(F.col("_k").alias("_o")).agg(end("_id").alias("_end"))
    nearest = _partners(pairs).join(ends, "_o").groupBy("_k").agg(end("_end").alias("_end"))
    return members.join(nearest, "_k").where(F.col("_id") >= F.col("_end") if earlier else F.col("_id") <= F.col("_end")).select("_id")


def first_row_pairs(pairs: DataFrame, members: DataFrame, n: int) -> DataFrame:
    """The first ``n`` pairs of rows by ``id1`` and ``id2``, as ``fuzzy_pairs`` has them."""
    ids = rows_with_partner(pairs, members, earlier=False).orderBy("_id").limit(n)  # each is the first of a pair
    others = members.select(F.col("_id").alias("id2"), F.col("_k").alias("_o"))
    return (members.join(ids, "_id", "left_semi").join(_partners(pairs), "_k").join(others, "_o").where(F.col("id2") >= F.col("_id"))
            .select(F.col("_id").alias("id1"), "id2", "similarity").orderBy("id1", "id2").limit(n))


def expand_to_ids(pairs: DataFrame, members: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Turn tuple pairs into row-id pairs ``id1 < id2``."""
    a = members.select(F.col("_id").alias("_a"), F.col("_k").alias("_ka"))
    b = members.select(F.col("_id").alias("_b"), F.col("_k").alias("_kb"))
    joined = pairs.join(a, "_ka").join(b, "_kb")
    return joined.select(
        F.least("_a", "_b").alias("id1"),
        F.greatest("_a", "_b").alias("id2"),
        "similarity",
        *extra,
    )


def fuzzy_pairs(
    df: DataFrame,
    id_col: str,
    fields: Sequence[str],
    threshold: float = 0.8,
    exact_cols: Sequence[str] = (),
    with_min_score: bool = False,
    work_dir: str | None = None,
) -> DataFrame:
    """All pairs ``id1 < id2`` whose every field passes at ``threshold`` and whose mean is below 1.

    ``exact_cols`` pins fields that must be equal after normalising (a class
    label, say); they join the blocking key.  With ``with_min_score`` the lowest
    field score is returned too, so one run at a low threshold can be filtered
    to any higher one.

    The tuple pairs and the rows of the tuples they name are written once under
    ``work_dir`` (the shared scratch folder by default), so that ``df`` isn't
    worked out again for either side of the pairs.
    """
    from scrubkit.sources.tables import cut_lineage, output_dir

    spark = df.sparkSession
    pairs, _ = scored_tuple_pairs(df, id_col, fields, threshold, exact_cols)
    out = output_dir(spark, work_dir, "fuzzy_pairs")
    pairs = cut_lineage(pairs.where(F.col("similarity") < 1.0), f"{out}/tuple_pairs")
    members = cut_lineage(class_members(df, id_col, fields, pairs, exact_cols), f"{out}/members")
    extra = ["min_score"] if with_min_score else []
    return expand_to_ids(pairs, members, extra)


def pair_scores(pairs: DataFrame, rows: DataFrame, id_col: str, fields: Sequence[str], left_col: str = "left_id", right_col: str = "right_id") -> DataFrame:
    """Given row pairs with their normalised fields ``l_v`` and ``r_v`` and the ``scores`` of all fields."""
    # Merged by id: Spark takes the arrays of fields for far smaller than they are, and would broadcast all rows.
    norm = normalized_fields(rows, id_col, fields).hint("merge")
    a = norm.select(F.col("_id").alias(left_col), F.col("_v").alias("l_v"))
    b = norm.select(F.col("_id").alias(right_col), F.col("_v").alias("r_v"))
    p = pairs.select(left_col, right_col).join(a, left_col).join(b, right_col)
    la, ra = _ratio_inputs(F.col("l_v"), F.col("r_v"))
    p = p.select(left_col, right_col, "l_v", "r_v", lcs_ratios(la, ra).alias("_ratios"))
    return p.select(left_col, right_col, "l_v", "r_v", _scores(F.col("l_v"), F.col("r_v"), F.col("_ratios"), len(fields)).alias("scores"))


def score_pairs(
    pairs: DataFrame,
    rows: DataFrame,
    id_col: str,
    fields: Sequence[str],
    threshold: float = 0.8,
    left_col: str = "left_id",
    right_col: str = "right_id",
) -> DataFrame:
    """Score given row pairs field by field.

    Returns ``left_col, right_col, mean_score, all_pass, field_scores,
    min_score, identical``.  Scoring stops at the first failing field:
    ``field_scores`` and ``mean_score`` cover fields up to and including it.
    ``min_score`` (-1 when a field is vetoed) and ``identical`` allow
    re-thresholding without rescoring.
    """
    k = len(fields)
    p = pair_scores(pairs, rows, id_col, fields, left_col, right_col)
    idx = F.sequence(F.lit(0), F.lit(k - 1))
    out = p.select(
        left_col, right_col, "scores",
        F.transform(idx, lambda i: pass_expr(F.col("l_v")[i], F.col("r_v")[i], F.col("scores")[i], threshold)).alias("passes"),
        F.exists(idx, lambda i: field_veto(F.col("l_v")[i], F.col("r_v")[i])).alias("vetoed"),
    )
    names = F.array(*[F.lit(f) for f in fields])
    fail_pos = F.array_position(F.col("passes"), False)  # 1-based, 0 when none fails
    upto = F.when(fail_pos == 0, F.lit(k)).otherwise(fail_pos.cast("int"))
    kept = F.slice("scores", 1, upto)
    return out.select(
        left_col,
        right_col,
        (F.aggregate(kept, F.lit(0.0), lambda acc, x: acc + x) / upto).alias("mean_score"),
        (fail_pos == 0).alias("all_pass"),
        F.slice(
            F.arrays_zip(names.alias("column"), F.col("scores").alias("similarity")), 1, upto
        ).cast("array<struct<column:string,similarity:double>>").alias("field_scores"),
        F.when(F.col("vetoed"), F.lit(-1.0)).otherwise(F.array_min("scores")).alias("min_score"),
        F.forall("scores", lambda x: x == 1.0).alias("identical"),
    )
