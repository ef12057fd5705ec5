"""Quality rules whose cutoffs keep a bound on false rejections.

A rule rejects a document when a measure of its text exceeds a cutoff. Cutoffs are not
set by hand. The labelled good documents are split in two by their text. In each stratum
of text lengths, one half proposes sets of cutoffs, from the loosest to the strictest;
the other half, the holdout, tests them in this order: an exact binomial test must show
that the whole set rejects at most ``risk`` of the stratum's good documents. The strictest set
before the first failure is used. A fixed order needs no correction for its length, so
the level is only divided by the number of strata, and with probability ``1 - error`` no
stratum breaks its bound. Where the labels are too few to prove any set, the rules stay off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmflow.llm.common import SPACE, materialize, text_or_empty

SYMBOLS = "#*$%&|<>"
# Upper ends of the strata, in words; the last stratum is open.
STRATA = (150, 400, 1000)
# A set of cutoffs lets pass so large a share of the proposing half by each measure.
LEVELS = (1.0, 0.9995, 0.999, 0.998, 0.996)


def _repeated_words(words: Column, windows: Column) -> Column:
    """Words covered by a 3-word window that occurs twice or more, from the
    windows as sorted ``(hash, start)`` pairs."""
    same = lambda x, i: F.coalesce(x["h"] == F.get(windows, i)["h"], F.lit(False))
    repeated = F.filter(windows, lambda x, i: same(x, i - 1) | same(x, i + 1))
    starts = F.sort_array(F.transform(repeated, lambda x: x["at"]))
    # Each start covers three words, less what the start before it has covered.
    none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last"))
    return F.aggregate(
        starts, none,
        lambda acc, s: F.struct((acc["n"] + F.least(F.lit(3), s - acc["last"])).alias("n"), s.alias("last")),
        lambda acc: acc["n"],
    )


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts of each text of ``docs(doc_id, text)``; a null text is empty.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words``, ``n_lines`` (lines with a word), ``n_capitals`` and
    ``text_hash``, which tells copies of a text.
    Windows are compared by a 64-bit hash within one document.
    """
    split = docs.select("doc_id", text_or_empty().alias("text")).select(
        "doc_id", "text",
        F.array_remove(F.split("text", f"[{SPACE}]+"), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE}]")).alias("lines"),
    )
    at = lambda i: F.get("words", i)
    windows = F.slice(
        F.transform("words", lambda w, i: F.struct(F.xxhash64(w, at(i + 1), at(i + 2)).alias("h"), i.alias("at"))),
        F.lit(1), F.greatest(F.size("words") - 2, F.lit(0)),
    )
    counted = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.translate("text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.char_length("text") - F.char_length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        F.char_length(F.regexp_replace("text", r"\P{Lu}+", "")).cast("long").alias("n_capitals"),
        F.xxhash64("text").alias("text_hash"), "words", F.sort_array(windows).alias("windows"),
    )
    return counted.withColumn("n_repeat_words", _repeated_words(F.col("words"), F.col("windows"))).drop("words", "windows")


def base_failed() -> Column:
    """Too short, or more than half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _rates() -> dict[str, Column]:
    """The measures that rules cut, each 0 for an empty text."""
    per = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
    return {
        "symbols": per("n_symbols", "word_chars"),
        "capitals": per("n_capitals", "word_chars"),
        "dup_lines": per("n_dup_lines", "n_lines"),
        "repeats": per("n_repeat_words", "n_words"),
    }


def _stratum() -> Column:
    out = F.lit(len(STRATA))
    for i, end in reversed(list(enumerate(STRATA))):
        out = F.when(F.col("n_words") < end, i).otherwise(out)
    return out


def _log_factorial(x: Column) -> Column:
    """ln(x!) by Stirling's series, exact to about 1e-12 from 20 on; by the
    factorial itself below."""
    x = x.cast("double")
    series = x * F.log(x) - x + 0.5 * F.log(2 * F.pi() * x) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return F.when(x > 20, series).otherwise(F.log(F.factorial(F.least(x, F.lit(20.0)).cast("int")).cast("double")))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), exact to rounding where k <= n p.

    Terms are summed from k downwards; they shrink, and after ten standard
    deviations the rest is below 1e-20 of the sum. Above the mean it is 1.
    """
    top = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * F.log(F.lit(p)) + (n - k) * F.log1p(F.lit(-p))
    steps = F.least(k, F.ceil(10 * F.sqrt(n * p) + 50)).cast("int")
    one = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] * (k - i + 1) * F.lit((1 - p) / p) / (n - k + i)
        return F.struct(term.alias("term"), (acc["sum"] + term).alias("sum"))

    below = F.when(steps > 0, F.sequence(F.lit(1), F.greatest(steps, F.lit(1)))).otherwise(F.array().cast("array<int>"))
    total = F.aggregate(below, one, add, lambda acc: acc["sum"])
    return F.when(k <= n * p, F.least(F.lit(1.0), F.exp(top) * total)).otherwise(F.lit(1.0))


def _exceeded(rates: dict[str, Column], cutoffs: Column) -> Column:
    """The names of the measures above their cutoffs."""
    return F.array_compact(F.array(*(F.when(rate > F.get(cutoffs, F.lit(i)), F.lit(name)) for i, (name, rate) in enumerate(rates.items()))))


def safe_cutoffs(good: DataFrame, risk: float, error: float) -> DataFrame:
    """``(stratum, level, cutoffs, n_good, n_rejected)``: the strictest proven set of cutoffs
    of each stratum, one for each measure, from the measures of labelled good documents. Copies of a
    text count once. ``risk`` is the largest share of good documents that a set may reject."""
    texts = good.dropDuplicates(["text_hash"]).select(
        _stratum().alias("stratum"), *(rate.alias(name) for name, rate in _rates().items()),
        (F.pmod(F.xxhash64("text_hash"), F.lit(2)) == 0).alias("proposes"),
    )
    levels = F.array(*map(F.lit, LEVELS))
    found = texts.where("proposes").groupBy("stratum").agg(*(F.percentile_approx(n, levels, 100_000).alias(n) for n in _rates()))
    sets = found.select("stratum", F.posexplode(F.arrays_zip(*_rates())).alias("level", "cut")).select(
        "stratum", "level", F.array(*(F.col(f"cut.{n}") for n in _rates())).alias("cutoffs")
    )
    rejected = F.size(_exceeded({n: F.col(n) for n in _rates()}, F.col("cutoffs"))) > 0
    tested = texts.where("NOT proposes").join(F.broadcast(sets), "stratum").groupBy("stratum", "level").agg(
        F.first("cutoffs").alias("cutoffs"), F.count("*").alias("n_good"), F.count_if(rejected).alias("n_rejected")
    )
    fails = binomial_tail(F.col("n_rejected"), F.col("n_good"), risk) > error / (len(STRATA) + 1)
    before = Window.partitionBy("stratum").orderBy("level")
    proven = tested.withColumn("fails", F.max(fails).over(before)).where("NOT fails")
    row = F.struct("level", "cutoffs", "n_good", "n_rejected")
    return proven.groupBy("stratum").agg(F.max_by(row, "level").alias("r")).select("stratum", "r.*")


def apply_rules(docs: DataFrame, labels: DataFrame, risk: float = 0.01, error: float = 0.05) -> DataFrame:
    """The measures of every row of ``docs(doc_id, text)`` with ``base_failed``,
    ``failed_rules`` and ``kept``.

    ``labels(doc_id, quality)`` marks good documents with 1; other and null values
    prove nothing. A document is kept unless the base rules fail it or a measure
    exceeds its cutoff in the stratum's proven set. A null or empty text fails the base
    rules. Repeated rows are measured and returned each; further columns are
    ignored; an empty table gives no rows.
    """
    measured = materialize(text_measures(docs).withColumn("base_failed", base_failed()), "measures")
    good = measured.where("not base_failed").join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi")
    cutoffs = F.lit(None).cast("array<double>")
    for row in safe_cutoffs(good, risk, error).collect():  # at most one for each stratum
        cutoffs = F.when(_stratum() == row["stratum"], F.array(*map(F.lit, row["cutoffs"]))).otherwise(cutoffs)
    out = measured.drop("text_hash").withColumn("failed_rules", _exceeded(_rates(), cutoffs))
    return out.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
