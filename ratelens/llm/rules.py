"""Quality rules for texts, kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger holds the measurements and one bit per
failed rule, so a policy (a named, versioned set of rules) is applied later with a bitwise AND,
and the effect of each rule is counted without reading a text again. Everything is Spark SQL.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words per window when repeated wording is measured.
WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A document fails the rule when ``fails``, SQL over the measurements, is true. ``bit`` never changes once ledgers are stored."""

    bit: int
    name: str
    fails: str


RULES = (
    Rule(0, "few_words", "n_words < 20"),
    Rule(1, "repeated_wording", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "many_symbols", "10 * n_symbols > n_words"),
    Rule(3, "repeated_lines", "10 * n_dup_lines > 3 * n_lines"),
    Rule(4, "long_words", "word_chars > 20 * n_words"),
)

#: Rules that reject a document, by version of the policy.
POLICIES = {
    "base": ("few_words", "repeated_wording"),
    "v1": ("few_words", "repeated_wording", "many_symbols", "repeated_lines", "long_words"),
}


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    bits = {rule.name: 1 << rule.bit for rule in RULES}
    return sum(bits[name] for name in POLICIES[policy])


def _grams(hashes: str, size: int, steps: list[int]) -> Column:
    """From each place that ``size`` items follow, one hash of the item there and those the steps lead to."""
    places = list(accumulate(steps))
    grams = F.transform(hashes, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in places]))
    return F.slice(grams, 1, F.greatest(F.size(hashes) - (size - 1), F.lit(0)))


def measure(docs: DataFrame) -> DataFrame:
    """Measurements of each text: doc_id, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words.

    Words are runs of characters other than ASCII white space. A null or empty text has zeros
    throughout. Lines without a word don't count. Other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = docs.select(
        "doc_id",
        F.filter(F.split(F.regexp_replace(text, r"[\x09-\x0D]+", " "), " "), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \x09-\x0D]")).alias("lines"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"))
    measures = ["doc_id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    hashed = words.select(
        "doc_id", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    # A window can only repeat where its first half does, and most texts repeat no half at all.
    half = WINDOW // 2
    halves = hashed.select(*measures, _grams("hashes", half, [1] * (half - 1)).alias("halves"))
    windows = halves.select(*measures, F.when(
        F.size(F.array_distinct("halves")) < F.size("halves"), _grams("halves", half + 1, [half])).alias("windows"))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    by_hash = windows.select(*measures, F.when(repeats, F.sort_array(F.transform(
        "windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("placed"))
    same = lambda x, i: F.coalesce(F.get("placed", i)["h"] == x["h"], F.lit(False))
    found = by_hash.select(*measures, F.sort_array(F.transform(
        F.filter("placed", lambda x, i: same(x, i + 1) | same(x, i - 1)), lambda x: x["i"])).alias("found"))
    covered = F.aggregate(
        "found", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct((a["n"] + i + WINDOW - F.greatest(a["end"], i)).alias("n"), (i + WINDOW).alias("end")),
        lambda a: a["n"])
    return found.select(*measures, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """The measurements of each document and ``failed``, with the bit set of every rule that it fails.

    Store the ledger before filtering it: Spark moves a filter below the measuring, which is then done many times over.
    """
    bits = [F.when(F.expr(rule.fails), F.lit(1 << rule.bit)).otherwise(F.lit(0)) for rule in RULES]
    return measure(docs).withColumn("failed", reduce(Column.bitwiseOR, bits).cast("long"))


def passes(policy: str) -> Column:
    """Whether a row of the ledger passes all rules of the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of the policy: documents that fail it, and those that only this rule rejects.

    Documents are first counted by failure bits, so at most one row per combination of bits is shuffled
    from a task. An empty ledger gives no rows.
    """
    mask = policy_mask(policy)
    counts = (ledger.select(F.col("failed").bitwiseAND(F.lit(mask)).alias("failed"))
              .groupBy("failed").agg(F.count("*").alias("n")))
    rules = [F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit"))
             for r in RULES if mask >> r.bit & 1]
    return (counts.select("failed", "n", F.inline(F.array(*rules)))
            .groupBy("rule").agg(
                F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
                F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_failed_only")))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements and verdict of every document: ``base_failed`` by the base policy, ``kept`` by the current one."""
    ledger = rule_ledger(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "n_lines", "failed")
