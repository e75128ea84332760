"""Find secrets in texts: known forms, and strings too random to be anything else.

Besides three patterns, every long string of letters and digits is a candidate. A window
moves over it one character at a time; the counts of characters in the window, and from
them its Shannon entropy, are updated by what enters and what leaves. Each class of
characters has its own limit, since a random string of few different characters has fewer
bits in a character than one of all letters and digits. Long words and paths come near these
limits too, so they hold only for windows that do not read like words. Strings that say they
are examples are allowed.

All work is done with Spark's own functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Kind, pattern, and the fewest characters (of the given group) that make it a secret.
# In `assign`, letters of the key are taken in either case.
PATTERNS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
RANDOM = "random"
KINDS = [kind for kind, *_ in PATTERNS] + [RANDOM]

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CANDIDATE = r"[A-Za-z0-9+/_=-]{24,}"
WINDOW = 20
# Class of a candidate's characters, and the bits a character must have in some window.
LIMITS = [(r"^[0-9A-Fa-f]+$", 3.0), (r"^(?=.*[0-9])(?=.*[A-Za-z])", 4.0)]
# The same for windows that do not read like words: letters of one case, these with digits,
# letters of both cases, and all. About 99 of 100 random strings of 24 characters reach them.
ODD_LIMITS = [
    (r"^(?=.*[A-Za-z])([^0-9A-Z]+|[^0-9a-z]+)$", 3.3), (r"^(?=.*[A-Za-z])([^A-Z]+|[^a-z]+)$", 3.45),
    (r"^(?=.*[A-Za-z])[^0-9]+$", 3.65), (r"[A-Za-z]", 3.7),
]
# Letter pairs that make up most of the words of European languages.
COMMON_PAIRS = (
    "ab ac ad ag ai al am an ap ar as at au ax ay be bi bl bo br ca ce ch ci ck co ct da de di do ds ea ec ed ee ef ei el em en ep "
    "er es et ev ex fa fe fi fo fr ge gi go gr gu ha he hi ho hu ic id ie ig il im in io ir is it ke la le li ll lo lu ly ma mb me "
    "mi mm mo mu na nd ne ng ni nn no ns nt nu ny oa ob od of og ol om on oo op or os ou ow pa pe pi pl po pp pr qu ra rd re ri ro "
    "rs rt ru ry sc se sh si so sp ss st su ta te th ti to tr ts tt tu ty ub uc ue ug ul um un up ur us ut va ve vi vo wa we wi xi"
)
# Random, but names of things and not secrets.
UUID = r"(?i)(?<![0-9a-f])[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}(?![0-9a-f])"
# Strings that stand in for a secret in examples, and runs in the order of the alphabet.
ALLOWED = r"(?i)example|sample|dummy|placeholder|change_?me|your_|xxxx|0123456789|abcdefgh"
# Longest string that such a word speaks for; a longer random one may hold it by chance.
ALLOWED_LENGTH = 256
MARK = "[SECRET]"
# Matches whose places are added up together.
BLOCK = 256


def _blocks(items: Column) -> Column:
    """An array cut into arrays of BLOCK elements, the last one shorter or empty.

    A loop that adds to an array or a text copies it at every step, so long ones go block by block."""
    return F.flatten(F.transform(F.array(items), lambda bound: F.transform(
        F.sequence(F.lit(0), F.size(bound), F.lit(BLOCK)), lambda before: F.slice(bound, before + 1, BLOCK)
    )))


def _places(text: Column, pattern: str) -> Column:
    """(start, end, match) of each match of `pattern`, in characters from 0.

    A split gives what lies between the matches; adding up lengths gives their places."""
    between, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.slice(between, 1, F.size(matches)).alias("gap"), matches.alias("match"))
    empty = F.array().cast("array<struct<start:int,end:int,match:string>>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        place = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(state["places"], F.array(place)).alias("places"))

    def add_block(done: Column, block: Column) -> Column:
        at = F.coalesce(F.get(done, F.size(done) - 1)["at"], F.lit(0))
        return F.concat(done, F.array(F.aggregate(block, F.struct(at.alias("at"), empty.alias("places")), add)))

    none = F.array().cast("array<struct<at:int,places:array<struct<start:int,end:int,match:string>>>>")
    found = F.aggregate(_blocks(pairs), none, add_block, lambda done: F.flatten(F.transform(done, lambda block: block["places"])))
    return F.when(text.rlike(pattern), found).otherwise(empty)


def _bits(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(0.0)


def _pair_sign(pair: Column) -> Column:
    """1 for two letters that are common in words, -1 for other letters, 0 for anything else."""
    return F.when(~pair.rlike("^[a-z]{2}$"), 0).when(F.instr(F.lit(COMMON_PAIRS), pair) > 0, 1).otherwise(-1)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once, however often and wherever it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _count(window: Column, character: Column) -> Column:
    return F.size(window) - F.size(F.array_remove(window, character))


def _over_windows(text: Column, window: int, finish: Callable[[Column, Column], Column]) -> Column:
    """`finish` of the highest Shannon entropy, in bits a character, of any `window` characters of
    `text`, and of any that do not read like words (minus infinity without such a window).

    With c of each character in the window, it is log2(window) - sum(c * log2(c)) / window;
    the sum is kept up to date by the counts of the two characters that change. The time
    taken is in proportion to the length of the text."""

    def changes(chars: Column, signs: Column) -> Column:
        """What each character, and the one that leaves for it, change in the sum and among the pairs."""

        def change(entering: Column, i: Column) -> Column:
            before = F.slice(chars, F.greatest(i - window, F.lit(0)) + 1, F.least(i, F.lit(window)))
            leaving, words = F.get(chars, i - window), F.get(signs, i) - F.coalesce(F.get(signs, i - window), F.lit(0))
            more = _with(_count(before, entering), lambda count: _bits(count + 1) - _bits(count))
            less = _with(_count(before, leaving), lambda count: _bits(count - 1) - _bits(count))
            total = F.when(leaving.isNull(), more).when(entering != leaving, more + less).otherwise(0.0)
            return F.struct(total.alias("sum"), words.alias("words"))

        return F.transform(chars, change)

    start = F.struct(
        F.lit(0).alias("at"), F.lit(0.0).alias("sum"), F.lit(0).alias("words"), F.lit(math.inf).alias("least"), F.lit(math.inf).alias("least_odd")
    )

    def move(state: Column, step: Column) -> Column:
        total, words = state["sum"] + step["sum"], state["words"] + step["words"]
        full = state["at"] >= window - 1
        least = F.when(full, F.least(state["least"], total)).otherwise(state["least"])
        odd = F.when(full & (words <= 0), F.least(state["least_odd"], total)).otherwise(state["least_odd"])
        return F.struct(
            (state["at"] + 1).alias("at"), total.alias("sum"), words.alias("words"), least.alias("least"), odd.alias("least_odd")
        )

    bits = F.lit(math.log2(window))

    def over(letters: Column) -> Column:
        chars = F.transform(letters, lambda x: F.instr(F.lit(ALPHABET), x))
        signs = F.transform(letters, lambda x, i: _pair_sign(F.lower(F.concat(x, F.coalesce(F.get(letters, i + 1), F.lit(""))))))
        steps = _with(chars, lambda known: _with(signs, lambda pairs: changes(known, pairs)))
        return F.aggregate(steps, start, move, lambda state: finish(bits - state["least"] / window, bits - state["least_odd"] / window))

    return _with(F.filter(F.split(text, ""), lambda x: x != ""), over)


def highest_entropy(text: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits a character, of any `window` characters of `text`."""
    return _over_windows(text, window, lambda highest, _: highest)


def _reaches(match: Column, entropy: Column, limits: list[tuple[str, float]]) -> Column:
    fits = F.lit(False)
    for characters, bits in reversed(limits):
        fits = F.when(match.rlike(characters), entropy >= bits).otherwise(fits)
    return fits


def _is_random(match: Column) -> Column:
    short = F.length(match) <= ALLOWED_LENGTH
    rest = F.regexp_replace(match, UUID, "-")
    rest = F.when(short, rest).otherwise(F.regexp_replace(rest, ALLOWED, ""))
    return ~(short & match.rlike(ALLOWED)) & _over_windows(
        rest, WINDOW, lambda highest, odd: _reaches(match, highest, LIMITS) | _reaches(match, odd, ODD_LIMITS)
    )


def find_secrets(text: Column) -> Column:
    """All secrets of a text: an array of (start, kind, end), kind as its place in KINDS.

    Ordered by start, then kind; places count characters from 0, the end excluded. Spans of
    different kinds may overlap. Without text, empty."""
    text = F.coalesce(text, F.lit(""))
    spans = []
    for number, (_, pattern, group, least) in enumerate(PATTERNS):
        places = _places(text, pattern)
        if group:
            places = F.filter(places, _long_enough(pattern, group, least))
        spans.append(F.transform(places, _span(number)))
    random = F.filter(_places(text, CANDIDATE), lambda x: _is_random(x["match"]))
    return F.array_sort(F.concat(*spans, F.transform(random, _span(len(PATTERNS)))))


def _long_enough(pattern: str, group: int, least: int) -> Callable[[Column], Column]:
    return lambda place: F.length(F.regexp_extract(place["match"], pattern, group)) >= least


def _span(kind: int) -> Callable[[Column], Column]:
    return lambda place: F.struct(place["start"].alias("start"), F.lit(kind).alias("kind"), place["end"].alias("end"))


def redact(text: Column, spans: Column) -> Column:
    """Put MARK in place of each span, one for those that overlap or touch."""

    def cut(state: Column, span: Column) -> Column:
        after = F.greatest(state["at"], F.lit(0))
        kept = F.substring(state["part"], after - state["base"] + 1, span["start"] - after)
        out = F.when(span["start"] > state["at"], F.concat(state["out"], kept, F.lit(MARK))).otherwise(state["out"])
        at = F.greatest(state["at"], span["end"])
        return F.struct(at.alias("at"), out.alias("out"), state["part"].alias("part"), state["base"].alias("base"))

    def cut_block(state: Column, block: Column) -> Column:
        base = F.greatest(state["at"], F.lit(0))
        end = F.greatest(state["at"], F.array_max(F.transform(block, lambda span: span["end"])))
        part = F.substring(state["rest"], 1, end - base)
        start = F.struct(state["at"].alias("at"), F.lit("").alias("out"), part.alias("part"), base.alias("base"))
        out = F.concat(state["out"], F.array(F.aggregate(block, start, cut, lambda done: done["out"])))
        rest = F.substring(state["rest"], end - base + 1, F.length(state["rest"]))
        return F.struct(end.alias("at"), out.alias("out"), rest.alias("rest"))

    start = F.struct(F.lit(-1).alias("at"), F.array().cast("array<string>").alias("out"), text.alias("rest"))
    done = F.aggregate(_blocks(spans), start, cut_block, lambda state: F.concat(F.array_join(state["out"], ""), state["rest"]))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the id column and `secrets`, as `find_secrets` gives them.

    Ids may be null or repeated; other columns are ignored."""
    return docs.select(id_column, find_secrets(F.col(text_column)).alias("secrets"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every row of `documents`: counts by known form, and all spans as text.

    `base_sha256` is a digest of the spans of known forms; `spans` also has the random strings.
    """
    names = F.array(*(F.lit(kind) for kind in KINDS))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")

    known = F.filter("secrets", lambda x: x["kind"] < len(PATTERNS))
    kinds = F.transform("secrets", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, n))).cast("long").alias(f"n_{kind}") for n, kind in enumerate(KINDS)]
    found = scan(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(
        "doc_id", *counts, F.sha2(written(known), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace the secrets in the texts of `docs`; every document stays."""
    found = docs.withColumn("_secrets", find_secrets(F.col("text")))
    changed = F.size("_secrets") > 0
    text = redact(F.col("text"), F.col("_secrets"))
    replaced = {"text": text, "n_chars": F.when(changed, F.length(text).cast("long")).otherwise(F.col("n_chars"))}
    return found.select(*(replaced[name].alias(name) if name in replaced else F.col(name) for name in docs.columns))
