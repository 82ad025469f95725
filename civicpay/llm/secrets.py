"""Secrets in texts: known formats, and other strings that look random rather than written.

Passwords and tokens after their names, cloud access keys and long hexadecimal digests are found
by their form.  Any other long run of key characters is judged by two first-order Markov models
over characters: one of random strings, one of the words and identifiers that people write.  Each
stretch that the first explains far better counts as a secret, so a name or path beside a key
neither hides it nor is taken for a part of it.  Everything here is a Spark SQL expression.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, functions as F

from civicpay.llm.common import adding, whole_text

# Name, pattern, and the characters that its last group needs at least.
FORMATS = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    ("access", r"(AKIA[A-Z0-9]{16,})", 20),
    ("hex", r"(?<![0-9a-f])([0-9a-f]{24,}+)", 24),
]
# Long runs of the characters that keys are made of.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])([A-Za-z0-9+/_=-]{20,}+)"
# Shorter ones, which are never reported and so hold few secrets, stand for ordinary text.
WRITTEN = r"(?<![A-Za-z0-9+/_=-])([A-Za-z0-9+/_=-]{2,19}+)(?![A-Za-z0-9+/_=-])"
# A stretch of a run is reported if it is this many times likelier as a random string.
ODDS = 1e6
# How many digests train the model of random strings.
DIGESTS = 2000
# Key characters lie between these code points.
FIRST, LAST = ord("+"), ord("z")
WIDTH = LAST - FIRST + 1
# How many pairs' worth the overall frequency of a character counts beside what follows another,
# and the least share it has however often that one was seen.
LEAN = 20
LEAST_LEAN = 0.01
# The share of the overall frequencies that is spread evenly over all characters.
EVEN = 0.001
# What a reported stretch is widened to: whole parts between separators, this long at least.
PART_BEFORE, PART_AFTER, LEAST = "(?<![A-Za-z0-9])[A-Za-z0-9]*+$", "^[A-Za-z0-9]*+", 20
MASK = "[secret]"
SPANS = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"


def _pairs(strings: DataFrame) -> dict[str, int]:
    """How often each pair of neighbouring characters occurs in column ``value``; at most WIDTH² pairs.

    Equal strings are counted before they are cut into pairs.
    """
    pairs = strings.groupBy("value").count().filter(F.length("value") > 1).select("count", F.explode(F.expr(
        "transform(sequence(1, length(value) - 1), i -> substring(value, i, 2))")).alias("pair"))
    return dict(pairs.groupBy("pair").agg(F.sum("count")).collect())


def _chances(counts: dict[str, int]) -> dict[tuple[int, int], float]:
    """Log-probability of b after a; rare a's lean on how usual b is anywhere.

    Pairs that never occur keep a share that doesn't shrink as the corpus grows, so the two models
    can be compared at any size.
    """
    codes = range(FIRST, LAST + 1)
    after = Counter()
    for pair, n in counts.items():
        after[pair[1]] += n
    usual = {b: (1 - EVEN) * after[chr(b)] / max(after.total(), 1) + EVEN / WIDTH for b in codes}
    result = {}
    for a in codes:
        row = {b: counts.get(chr(a) + chr(b), 0) for b in codes}
        seen = sum(row.values())
        lean = max(LEAN / (seen + LEAN), LEAST_LEAN)
        result |= {(a, b): math.log((1 - lean) * n / max(seen, 1) + lean * usual[b]) for b, n in row.items()}
    return result


def train_randomness(docs: DataFrame) -> Column:
    """The log-likelihood ratio of each pair of characters, as a constant array.

    Ordinary samples are the shorter runs of key characters in all documents, random ones digests
    in base 64 and hexadecimal.  Separators and doubled characters never speak for a random string:
    paths, rulers and padding have them too.
    """
    written = _pairs(docs.select(F.explode(F.array_distinct(F.regexp_extract_all(
        whole_text(), F.lit(WRITTEN)))).alias("value")))
    digest = F.sha2(F.col("id").cast("string"), 256)
    drawn = _pairs(docs.sparkSession.range(DIGESTS).select(F.explode(F.array(
        digest, F.translate(F.base64(F.unhex(digest)), "=", ""))).alias("value")))
    random, ordinary = _chances(drawn), _chances(written)

    def ratio(a: int, b: int) -> float:
        found = random[a, b] - ordinary[a, b]
        return found if a != b and (chr(a) + chr(b)).isalnum() else min(found, 0.0)

    # Cast from one text, so that the plan holds a single constant.
    return F.split(F.lit(",".join(f"{ratio(*k):.4f}" for k in sorted(random))), ",").cast("array<double>")


def _random_stretches(run: Column, ratios: Column, limit: float) -> Column:
    """Spans of the stretches of ``run`` whose summed ratio exceeds ``limit``.

    The run is split into characters once and read once.  A stretch starts where the sum leaves 0
    and ends at its highest sum, once the sum is back at 0 or has fallen by ``limit``.
    """
    value = run["value"]

    def with_best(state: Column) -> Column:
        return F.when(state["best"] > limit, F.concat(state["found"], F.array(F.struct(
            state["start"].alias("start"), state["end"].alias("end"))))).otherwise(state["found"])

    def step(state: Column, code: Column) -> Column:
        over = (state["here"] <= 0) | (state["here"] < state["best"] - limit)
        best = F.when(over, 0.0).otherwise(state["best"])
        here = F.when(over, 0.0).otherwise(state["here"]) + F.coalesce(
            F.get(ratios, state["last"] * WIDTH + code), F.lit(0.0))
        return F.struct(
            (state["at"] + 1).alias("at"), code.alias("last"), here.alias("here"), F.greatest(best, here).alias("best"),
            F.when(over, state["at"] - 1).otherwise(state["start"]).alias("start"),
            F.when(here > best, state["at"] + 1).otherwise(state["end"]).alias("end"),
            F.when(over, with_best(state)).otherwise(state["found"]).alias("found"))

    nothing = F.struct(
        F.lit(0).alias("at"), F.lit(None).cast("int").alias("last"), F.lit(0.0).alias("here"), F.lit(0.0).alias("best"),
        F.lit(0).alias("start"), F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int>>").alias("found"))
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c) - FIRST)
    stretches = F.aggregate(codes, nothing, step, with_best)

    def whole_parts(stretch: Column) -> Column:
        start = stretch["start"] - F.length(F.regexp_extract(F.substring(value, F.lit(1), stretch["start"]), PART_BEFORE, 0))
        end = stretch["end"] + F.length(F.regexp_extract(F.substring(value, stretch["end"] + 1, F.length(value)), PART_AFTER, 0))
        return F.struct((run["start"] + start).alias("start"), run["rank"].alias("rank"), run["kind"].alias("kind"),
                        (run["start"] + end).alias("end"), F.substring(value, start + 1, end - start).alias("value"))

    return F.filter(F.array_distinct(F.transform(stretches, whole_parts)), lambda s: s["end"] - s["start"] >= LEAST)


def _spans(kind: str, rank: int, found: Column, groups: Column, gaps: Column, least: int) -> Column:
    """Places of the matches of one pattern, from the matches and the text between them."""
    def step(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["gap"])
        end = start + F.length(match["found"])
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                                end.alias("end"), match["group"].alias("value")))
        return F.struct(end.alias("at"), F.when(F.length(match["group"]) >= least, F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    matches = F.arrays_zip(found.alias("found"), groups.alias("group"), F.slice(gaps, 1, F.size(found)).alias("gap"))
    return F.aggregate(matches, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")), step,
                       lambda state: state["spans"])


def _locate(docs: DataFrame, kind: str, rank: int, pattern: str, least: int) -> DataFrame:
    """Add column ``_<kind>`` with the spans of ``pattern`` in ``_text``."""
    docs = docs.withColumn("_found", F.regexp_extract_all("_text", F.lit(pattern), F.lit(0)))
    spans = _spans(kind, rank, F.col("_found"), F.regexp_extract_all("_text", F.lit(pattern), F.lit(1)),
                   F.split("_text", pattern, -1), least)
    return docs.withColumn(f"_{kind}", F.when(F.size("_found") > 0, spans).otherwise(
        F.array().cast(SPANS))).drop("_found")


@adding("secrets")
def find_secrets(docs: DataFrame, odds: float = ODDS) -> DataFrame:
    """Add ``secrets`` to ``docs`` (text and any others): every secret in order of its place.

    Each has start and end (code points, end exclusive), kind and value; rank orders kinds that
    start together.  Strings found only by the models have the kind ``random``, are parts of a
    run, without the name or path beside them, and overlap none in a known format.  A missing or
    empty text has none.  Every row and column stays.
    """
    ratios = train_randomness(docs)
    found = docs.withColumn("_text", whole_text())
    for rank, (kind, pattern, least) in enumerate(FORMATS):
        found = _locate(found, kind, rank, pattern, least)
    found = _locate(found, "random", len(FORMATS), CANDIDATE, LEAST)
    found = found.withColumn("_known", F.concat(*(F.col(f"_{kind}") for kind, _, _ in FORMATS)))
    random = F.flatten(F.transform("_random", lambda run: _random_stretches(run, ratios, math.log(odds))))
    unknown = F.filter(random, lambda span: ~F.exists(
        "_known", lambda known: (known["start"] < span["end"]) & (known["end"] > span["start"])))
    return found.select(*docs.columns, F.array_sort(F.concat("_known", unknown)).alias("secrets"))


@adding()
def mask_secrets(docs: DataFrame, odds: float = ODDS, mask: str = MASK) -> DataFrame:
    """``docs`` with every secret in column ``text`` replaced by ``mask``; rows and columns stay.

    Overlapping secrets are masked together, and a text without secrets is not touched.
    """
    def step(state: Column, span: Column) -> Column:
        between = F.substring("text", state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] < state["at"], state["out"])
                        .otherwise(F.concat(state["out"], between, F.lit(mask))).alias("out"))

    masked = F.aggregate("secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                         lambda state: F.concat(state["out"], F.substring("text", state["at"] + 1, F.length("text"))))
    return find_secrets(docs, odds).withColumn(
        "text", F.when(F.size("secrets") > 0, masked).otherwise(F.col("text"))).select(*docs.columns)
