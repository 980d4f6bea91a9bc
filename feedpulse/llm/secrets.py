"""Find and redact credentials in documents: known forms, and strings of high entropy.

Known forms are matched by pattern. Other strings long enough to be a key are
judged by the Shannon entropy of a window that slides over them. The window keeps
one count per character of the string's class; each step changes two counts, and
the entropy follows from what they add and take away.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known forms, in the order that decides between spans with one start.
ASSIGN = r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
ASSIGNED = r"""(?i)^(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"

#: A string that may be a key: 20 characters or more, a digit among them.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}"

#: A word or number in a path, and a part of a path: such words with marks between them, or nothing.
_WORD = r"(?:(?:[A-Z]?[a-z]++(?:[A-Z][a-z]{2,}+)*+|[A-Z]++)[0-9]{0,8}+|[0-9]++[a-z]{0,3}+)"
_PART = rf"[_=-]*+(?:{_WORD}(?:[_=-]++{_WORD})*+[_=-]*+)?+"
#: Strings that look random and are none: UUIDs, dates and versions, paths of words, runs of the alphabet, documentation samples.
ALLOWED = (
    rf"^{_PART}(?:/{_PART}){{3,}}+$|(?i)^[0-9a-f]{{8}}(-[0-9a-f]{{4}}){{3}}-[0-9a-f]{{12}}$|^[0-9_=+/-]+$"
    r"|abcdefgh|01234567|12345678|example"
)

_MARK = "\x01"
_SPAN = "array<struct<start:int,rank:int,end:int>>"


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet and the bits per character from which a window of it counts as random."""

    characters: str
    bits: float


CLASSES = (
    CharacterClass("0123456789abcdef", 3.1),
    CharacterClass("0123456789ABCDEF", 3.1),
    CharacterClass(string.ascii_lowercase + string.digits, 3.7),
    CharacterClass(string.ascii_uppercase + string.digits, 3.7),
    CharacterClass(string.ascii_letters + string.digits + "+/_=-", 3.9),
)
KINDS = ("assign", "access", "hex", "entropy")
WINDOW = 20


def _pieces(text: Column, pattern: str) -> Column:
    """The text cut around its matches: every second piece is one. The mark itself may stand in a text, so it gives way first."""
    return F.split(F.regexp_replace(F.replace(text, F.lit(_MARK), F.lit("\x02")), f"({pattern})", f"{_MARK}$1{_MARK}"), _MARK)


def _spans(pieces: Column, kind: str, keep) -> Column:
    """Spans (start, rank, end) of the matches that `keep` accepts, in code points."""
    rank = F.lit(KINDS.index(kind))

    def step(seen: Column, piece: Column) -> Column:
        end = seen["at"] + F.length(piece)
        span = F.struct(seen["at"].alias("start"), rank.alias("rank"), end.alias("end"))
        found = F.when(seen["match"] & keep(piece), F.array_append(seen["found"], span)).otherwise(seen["found"])
        return F.struct(end.alias("at"), (~seen["match"]).alias("match"), found.alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("match"), F.array().cast(_SPAN).alias("found"))
    return F.when(F.size(pieces) > 1, F.aggregate(pieces, start, step, lambda seen: seen["found"])).otherwise(F.array().cast(_SPAN))


def window_entropy(value: Column, characters: str, width: int = WINDOW, enough: float = math.inf) -> Column:
    """The highest entropy, in bits per character, of any `width` consecutive characters; the first that reaches `enough`, if any does.

    The value is at least that long and holds only the characters given. It is taken
    apart once, so the work grows with its length alone.
    """
    weights = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(width + 2)])
    most = width * math.log2(width)
    found = (math.log2(width) - enough) * width

    def weight(n: Column) -> Column:
        return F.element_at(weights, n + 1)

    places = F.transform(F.split(value, ""), lambda c: F.position(c, F.lit(characters)))
    left = F.concat(F.array_repeat(F.lit(0), width), F.slice(places, 1, F.greatest(F.size(places) - width, F.lit(0))))

    def step(seen: Column, moved: Column) -> Column:
        entering, leaving = moved["entering"], moved["leaving"]
        more = F.element_at(seen["counts"], entering) - F.when(entering == leaving, 1).otherwise(0)
        less = F.element_at(seen["counts"], F.greatest(leaving, F.lit(1)))
        spread = (
            seen["spread"]
            + (weight(more + 1) - weight(more))
            - F.when(leaving > 0, weight(less) - weight(F.greatest(less - 1, F.lit(0)))).otherwise(0.0)
        )
        counts = F.transform(
            seen["counts"], lambda n, k: n + F.when(k + 1 == entering, 1).otherwise(0) - F.when(k + 1 == leaving, 1).otherwise(0)
        )
        least = F.when(seen["at"] >= width - 1, F.least(seen["least"], spread)).otherwise(seen["least"])
        after = F.struct((seen["at"] + 1).alias("at"), counts.alias("counts"), spread.alias("spread"), least.alias("least"))
        return F.when(seen["least"] <= found, seen).otherwise(after)

    start = F.struct(
        F.lit(0).alias("at"),
        F.array_repeat(F.lit(0), len(characters)).alias("counts"),
        F.lit(0.0).alias("spread"),
        F.lit(most).alias("least"),
    )
    moves = F.zip_with(places, left, lambda i, o: F.struct(i.alias("entering"), o.alias("leaving")))
    return F.aggregate(moves, start, step, lambda seen: math.log2(width) - seen["least"] / width)


def looks_random(value: Column) -> Column:
    """Whether a candidate string passes the entropy bound of the smallest class that holds it, and is on no allow-list."""
    judged = F.when(value.rlike(ALLOWED), False)
    for kind in CLASSES:
        judged = judged.when(value.rlike(f"^[{kind.characters}]+$".replace("-]", "\\-]")), window_entropy(value, kind.characters, enough=kind.bits) >= kind.bits)
    return judged.otherwise(False)


def _found(text: Column) -> tuple[Column, Column]:
    """Spans of the known forms, and of other strings of high entropy."""
    base = F.concat(
        _spans(_pieces(text, ASSIGN), "assign", lambda piece: F.length(F.regexp_extract(piece, ASSIGNED, 1)) >= 6),
        _spans(_pieces(text, ACCESS), "access", lambda piece: F.lit(True)),
        _spans(_pieces(text, HEX), "hex", lambda piece: F.lit(True)),
    )
    return F.array_sort(base), _spans(_pieces(text, CANDIDATE), "entropy", looks_random)


def secret_spans(documents: DataFrame) -> DataFrame:
    """Per row of documents(doc_id, text): doc_id, and the spans of secrets in its text.

    `base` holds the known forms and `spans` these and other random-looking
    strings that touch none of them; both are arrays of (start, end, kind), by
    start and then kind, in code points with an exclusive end. Null and empty
    texts have none. Every row gives one row, repeated ones too; other columns
    are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    base, random = _found(text)
    rows = documents.select("doc_id", base.alias("base"), random.alias("random"))
    apart = F.filter("random", lambda x: ~F.exists("base", lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])))
    kinds = F.array(*[F.lit(kind) for kind in KINDS])

    def named(spans: Column) -> Column:
        return F.transform(
            spans, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), F.element_at(kinds, x["rank"] + 1).alias("kind"))
        )

    return rows.select("doc_id", named(F.col("base")).alias("base"), named(F.array_sort(F.concat("base", apart))).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def redacted(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with each secret in `text` replaced by a mask; all rows and columns stay, and null texts stay null."""
    rows = documents.select(F.struct("*").alias("row"))
    base, random = _found(F.coalesce("row.text", F.lit("")))
    text = F.col("row.text")

    def step(seen: Column, span: Column) -> Column:
        gap = F.substring(text, seen["at"] + 1, F.greatest(span["start"] - seen["at"], F.lit(0)))
        new = F.when(span["start"] >= seen["at"], F.concat(seen["text"], gap, F.lit(mask))).otherwise(seen["text"])
        return F.struct(F.greatest(seen["at"], span["end"]).alias("at"), new.alias("text"))

    clean = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        step,
        lambda seen: F.concat(seen["text"], F.substring(text, seen["at"] + 1, F.length(text))),
    )
    spanned = rows.select("row", F.array_sort(F.concat(base, random)).alias("spans"))
    return spanned.select(F.col("row").withField("text", F.when(F.size("spans") > 0, clean).otherwise(text)).alias("row")).select("row.*")
