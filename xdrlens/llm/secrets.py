"""Secrets in texts: known patterns plus a character model, in Spark SQL functions.

Patterns find assigned passwords and tokens, access keys and long hex strings.
Other long strings are scored by two models. A random string draws evenly from
the kinds of characters it has. An ordinary one (an identifier, path or slug) is
a row of words from the documents, joined by separators, capitals or digits. The
logarithms of the likelihood ratio are one table over character pairs, so scoring
is a sum of lookups.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xdrlens.llm.columns import free_name

# kind -> (pattern, group whose length counts, least length), in output order
PATTERNS = {
    "assign": (
        r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    # A run of 24 or more is the same as a whole run that is long enough.
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
KINDS = [*PATTERNS, "random"]

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"

# Log-likelihood ratio per character pair above which a candidate is a secret.
LEAST_RATIO = 0.5

# Weight of letters that do not depend on the one before, for names that the documents do not hold.
EVEN_SHARE = 0.1

# Kinds of characters in ALPHABET, and how many there are of each.
CHARACTER_KINDS = {"[A-Z]": 26, "[a-z]": 26, "[0-9]": 10, "[+/_-]": 4}

# Places where a new word starts without a separator, as in readFile2.
WORD_CHANGE = "(?<=[a-z])(?=[A-Z])|(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])"


def match_spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Leftmost matches that do not overlap, as (start, order of kind, end).

    Splitting at the pattern gives the lengths between matches, and so their
    positions in code points. Matches whose group is shorter than ``least`` go.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    checked = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    gaps = F.split(text, pattern, -1)
    span = "struct<start: int, kind: int, end: int>"
    located = F.aggregate(
        F.arrays_zip(gaps.alias("gap"), matches.alias("match"), checked.alias("checked")),
        F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("found")),
        lambda acc, x: F.struct(
            (acc["at"] + F.length(x["gap"]) + F.coalesce(F.length(x["match"]), F.lit(0))).alias("at"),
            F.when(F.length(x["checked"]) >= least, F.array_append(acc["found"], F.struct(
                (acc["at"] + F.length(x["gap"])).alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                (acc["at"] + F.length(x["gap"]) + F.length(x["match"])).alias("end")))).otherwise(acc["found"]).alias("found")),
        lambda acc: acc["found"])
    return F.when(text.rlike(pattern), located).otherwise(F.array().cast(f"array<{span}>"))


def _pair_codes(string: Column) -> Column:
    """Numbers of the adjacent character pairs: first * size of the alphabet + second."""
    place = F.transform(F.filter(F.split(string, ""), lambda c: c != ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    return F.zip_with(
        F.slice(place, F.lit(1), F.greatest(F.size(place) - 1, F.lit(0))),
        F.slice(place, F.lit(2), F.greatest(F.size(place) - 1, F.lit(0))),
        lambda a, b: a * len(ALPHABET) + b)


def train_ratios(docs: DataFrame) -> list[float]:
    """Log-likelihood ratios (random to ordinary) of all pairs of characters.

    Ordinary strings are learned from the words of all documents, outside the
    known patterns, with "_" for the end of a word. Words are counted first,
    so only distinct ones are taken apart, and only the counts of pairs (at
    most one per entry of the table) reach the driver. The random model here
    draws from the whole alphabet.
    """
    known = "|".join(pattern for pattern, _, _ in PATTERNS.values())
    words = docs.select(F.explode(F.split(F.regexp_replace("text", known, " "), r"[^\p{L}0-9]+")).alias("word")).groupBy("word").count()
    parts = F.concat(F.lit("_"), F.lower(F.regexp_replace("word", WORD_CHANGE, "_")), F.lit("_"))
    pairs = words.where(F.col("word").rlike("^[A-Za-z0-9]+$")).select("count", F.explode(_pair_codes(parts)).alias("pair"))
    size = len(ALPHABET)
    counts = {divmod(r["pair"], size): r["n"] for r in pairs.groupBy("pair").agg(F.sum("count").alias("n")).collect()}
    return _pair_ratios({(ALPHABET[a], ALPHABET[b]): n for (a, b), n in counts.items()})


def _pair_ratios(counts: dict[tuple[str, str], int]) -> list[float]:
    """The table of ``train_ratios`` from the counts of pairs of lower-case letters, digits and "_"."""
    symbols = sorted({_symbol(c) for c in ALPHABET})
    firsts, seconds = dict.fromkeys(symbols, 0), dict.fromkeys(symbols, 0)
    for (a, b), n in counts.items():
        firsts[a] += n
        seconds[b] += n
    total = sum(firsts.values())

    def follows(a: str, b: str) -> float:
        """Probability of ``b`` after ``a``, mixed with that of ``b`` anywhere and an even one."""
        anywhere = 0.5 * (seconds[b] / total if total else 1 / len(symbols)) + 0.5 / len(symbols)
        seen = counts.get((a, b), 0) / firsts[a] if firsts[a] else anywhere
        return (1 - EVEN_SHARE) * seen + EVEN_SHARE * anywhere

    def chance(a: str, b: str) -> float:
        if _symbol(a) == _symbol(b) == "_":
            return 1 / CHARACTER_KINDS["[+/_-]"]
        if a.isdigit() and b.isdigit():
            return 1 / CHARACTER_KINDS["[0-9]"]
        if a.isalnum() and b.isalnum() and (a.isdigit() != b.isdigit() or a.islower() and b.isupper()):
            return follows(_symbol(a), "_") * follows("_", _symbol(b))
        return follows(_symbol(a), _symbol(b))

    return [-math.log(len(ALPHABET) * chance(a, b)) for a in ALPHABET for b in ALPHABET]


def _symbol(character: str) -> str:
    """What the model of words sees of a character."""
    return character.lower() if character.isalnum() else "_"


def random_string_spans(text: Column, ratios: list[float], least: float = LEAST_RATIO) -> Column:
    """Long strings that the character models take for random."""
    table = F.array(*[F.lit(r) for r in ratios])
    spans = match_spans(text, "random", CANDIDATE, 0, 0)

    def is_random(span: Column) -> Column:
        string = F.substring(text, span["start"] + 1, span["end"] - span["start"])
        total = F.aggregate(_pair_codes(string), F.lit(0.0), lambda acc, c: acc + F.get(table, c))
        drawn_from = sum(F.when(string.rlike(kind), n).otherwise(0) for kind, n in CHARACTER_KINDS.items())
        # The table has random strings draw from the whole alphabet, this one draws from fewer characters.
        return total > (least - F.log(len(ALPHABET) / drawn_from)) * (span["end"] - span["start"] - 1)

    return F.filter(spans, is_random)


def find_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``docs`` plus ``_base`` and ``_secrets`` (see ``free_name``): sorted arrays of (start, kind, end).

    Positions are code points, ends exclusive; kinds are numbered as in
    ``KINDS``. ``_secrets`` holds the matches of the patterns and the random
    strings that overlap none of them. Null and empty texts have no secrets.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    known, found = free_name(docs, "_base"), free_name(docs, "_secrets")
    base = F.array_sort(F.concat(*[match_spans(text, k, *p) for k, p in PATTERNS.items()]))
    more = F.filter(random_string_spans(text, ratios), lambda r: ~F.exists(
        F.col(known), lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
    return docs.withColumn(known, base).withColumn(found, F.array_sort(F.concat(known, more)))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, ratios: list[float], mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; other texts stay as they are.

    Overlapping secrets are replaced together. ``n_chars``, if there is such a
    column, is counted again for changed texts.
    """
    text, spans = F.col("text"), F.col(free_name(docs, "_secrets"))
    masked = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(s["start"] >= acc["at"], F.concat(acc["text"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mask)))
            .otherwise(acc["text"]).alias("text")),
        lambda acc: F.concat(acc["text"], F.substring(text, acc["at"] + 1, F.length(text))))
    changed = F.size(spans) > 0
    out = find_secrets(docs, ratios).withColumn("text", F.when(changed, masked).otherwise(text))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return out.select(*docs.columns)


def document_secrets(spark, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known patterns and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    count = lambda k: F.size(F.filter("_base", lambda s: s["kind"] == KINDS.index(k))).cast("long").alias(f"n_{k}")
    return find_secrets(docs, train_ratios(docs)).select(
        "doc_id", *[count(k) for k in PATTERNS], F.sha2(span_text(F.col("_base")), 256).alias("base_sha256"),
        span_text(F.col("_secrets")).alias("spans"))
