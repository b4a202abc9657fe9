"""Document rules and host verdicts: which web texts are worth keeping.

Each document is measured and held against a few rules.  Failures are then
counted by host.  A host with few documents says little about itself, so its
failure rate is drawn towards the rate of all hosts by a beta prior fitted to
their spread.  Documents of a host that surely fails more often than not go as
well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubkit.llm.staging import documents, stage
from scrubkit.llm.words import let, shingle_hashes, words

MIN_WORDS = 50
WINDOW = 3
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated_words(hashes: Column) -> Column:
    """Words covered by windows whose hash occurs at least twice among ``hashes``."""
    def covered(marked: Column) -> Column:
        same = lambda e, i: F.coalesce(F.get(marked, i)["h"] == e["h"], F.lit(False))
        twins = F.filter(marked, lambda e, i: same(e, i - 1) | same(e, i + 1))
        spans = F.transform(twins, lambda e: F.sequence(e["i"], e["i"] + WINDOW - 1))
        return F.size(F.array_distinct(F.flatten(spans)))

    in_order = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(in_order, covered))


def measure(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the columns of ``MEASURES``; a null text measures zero throughout.

    ``n_dup_lines`` counts lines that hold a word and equal an earlier line;
    ``n_repeat_words`` counts the words that lie in any three-word window found
    at least twice in the text.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\n\x0b\x0c\r"))) > 0)
    return (df.withColumns({"_words": words(body), "_lines": lines}).withColumn("_hashes", shingle_hashes(F.col("_words"), WINDOW))
            .withColumns({
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": _repeated_words(F.col("_hashes")).cast("long"),
            }).drop("_words", "_lines", "_hashes"))


def base_failed() -> Column:
    """Too short to teach anything, or mostly repetition."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def junk_rules() -> dict[str, Column]:
    """Further signs of junk; they count against the host, not against the single document."""
    mean_length = F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols": F.col("n_symbols") * 10 > F.col("n_words"),
        "repeated_lines": F.col("n_dup_lines") >= 5,
        "word_length": (mean_length < 2) | (mean_length > 15),
    }


def host_verdicts(measured: DataFrame, host: str, certainty: float = 1.645) -> DataFrame:
    """Per host: ``documents``, ``failures``, the shrunken ``failure_rate`` and ``host_rejected``.

    The prior Beta(a, b) has the mean failure rate of all documents and the
    spread of the hosts' rates, less what chance alone adds to it (method of
    moments).  A host goes when it surely fails more often than not, and more
    often than documents do on the whole: its rate has to lie ``certainty``
    standard deviations of its own posterior above both.  Null hosts form one host.
    """
    failed = base_failed()
    for rule in junk_rules().values():
        failed = failed | rule
    hosts = measured.groupBy(F.col(host).alias("_host")).agg(F.count(F.lit(1)).alias("documents"), F.count_if(failed).alias("failures"))
    rate = F.col("failures") / F.col("documents")
    m = hosts.agg((F.sum("failures") / F.sum("documents")).alias("mean"), F.var_pop(rate).alias("spread"), F.avg(1 / F.col("documents")).alias("chance")).first()
    mean = min(max(m["mean"] or 0.0, 1e-6), 1 - 1e-6)
    spread = (m["spread"] or 0.0) - mean * (1 - mean) * (m["chance"] or 0.0)
    strength = min(max(mean * (1 - mean) / max(spread, 1e-9) - 1, 1.0), 1000.0)
    weight = F.col("documents") + strength
    doubt = F.sqrt(F.col("failure_rate") * (1 - F.col("failure_rate")) / (weight + 1))
    return (hosts.withColumn("failure_rate", (F.col("failures") + mean * strength) / weight)
            .withColumn("host_rejected", F.col("failure_rate") - certainty * doubt > max(0.5, mean)))


def judge(measured: DataFrame, host: str) -> DataFrame:
    """``measured`` rows (read twice) with ``base_failed`` and ``kept``."""
    rejected = host_verdicts(measured, host).where("host_rejected").select("_host", "host_rejected")
    joined = measured.join(rejected, measured[host].eqNullSafe(rejected["_host"]), "left")
    return (joined.withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & F.col("host_rejected").isNull()).drop("_host", "host_rejected"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    slim = measure(documents(spark, folder).select("doc_id", "source", "text")).drop("text")
    return judge(stage(slim, "quality"), "source").select("doc_id", *MEASURES, "base_failed", "kept")


def keep_good(docs: DataFrame, host: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns."""
    names = [f"_own_{i}" for i in range(len(docs.columns))]
    own = docs.toDF(*names)
    text, source = (names[docs.columns.index(c)] for c in ("text", host))
    kept = judge(stage(measure(own, text), "quality"), source).where("kept")
    return kept.select(*[F.col(n).alias(c) for n, c in zip(names, docs.columns)])
