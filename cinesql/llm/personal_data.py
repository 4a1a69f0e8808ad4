"""Personal data: patterns propose spans, check digits confirm, context decides.

Each kind has a pattern, a validator over the matched text and a prior score.
Kinds whose pattern and validator are enough of a proof (e-mail and IP
addresses, card numbers that pass Luhn, phone numbers with a country code) are
always reported. Others need more: an account number must pass the mod-97
check, a short card number or an identity number only counts near a word such
as "card" or "social security". All matching is Spark column functions.

Java's possessive quantifiers keep matching linear on long runs of digits or
letters; they match the same spans as plain ones here, because what follows
each such group can't begin inside it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesql.llm.columns import let, running
from cinesql.llm.tables import read_table

CONTEXT_CHARS = 40
MIN_SCORE = 0.6


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_ok(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def term(i: Column) -> Column:
        d = F.substr(digits, -i, F.lit(1)).cast("int")
        doubled = F.when(d > 4, 2 * d - 9).otherwise(2 * d)
        return F.when(i % 2 == 0, doubled).otherwise(d)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda acc, i: acc + term(i))
    return (F.length(digits) > 0) & (total % 10 == 0)


def mod97_ok(account: Column) -> Column:
    """Whether an international account number leaves 1 when divided by 97."""
    compact = F.regexp_replace(account, " ", "")
    moved = F.concat(F.substr(compact, F.lit(5)), F.substr(compact, F.lit(1), F.lit(4)))

    def step(acc: Column, i: Column) -> Column:
        code = F.ascii(F.substr(moved, i, F.lit(1)))
        return F.when(code >= 65, (acc * 100 + code - 55) % 97).otherwise((acc * 10 + code - 48) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), step) == 1


def _ip_ok(value: Column) -> Column:
    def small(part: Column) -> Column:
        bare = F.regexp_replace(part, "^0+(?=[0-9])", "")
        return (F.length(bare) < 3) | ((F.length(bare) == 3) & (bare <= "255"))

    return F.forall(F.split(value, r"\."), small)


def _card_ok(value: Column) -> Column:
    return let(_digits(value), lambda d: F.when(F.length(d).between(16, 19), luhn_ok(d)).otherwise(False))


def _short_card_ok(value: Column) -> Column:
    return let(_digits(value), lambda d: F.when(F.length(d).between(13, 15), luhn_ok(d)).otherwise(False))


def _phone_ok(value: Column) -> Column:
    return F.length(_digits(value)).between(8, 15)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``needs`` is a pattern without which a text can't hold a match; it is
    cheap to test. ``context`` words nearby add ``bonus`` to ``score``; a span
    counts from MIN_SCORE on.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column] | None = None
    needs: str = ""
    score: float = 1.0
    context: str = ""
    bonus: float = 0.3


_MAIL = "[A-Za-z0-9._%+-]"
BASE_KINDS = (
    Kind("email", rf"(?:\G|(?<!{_MAIL})){_MAIL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", needs="@"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _ip_ok, needs="."),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _card_ok),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _phone_ok, needs="+"),
)
# The first two find numbers that the base patterns run together with a number beside them.
MORE_KINDS = (
    Kind("card_number", r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){3}(?![0-9])", _card_ok),
    Kind("phone_number", r"\+[0-9]{1,3}[ -]?\([0-9]{2,4}\)[ -]?[0-9]{3,4}[ -]?[0-9]{3,4}(?![0-9])", needs="+"),
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}\b", mod97_ok, score=0.9),
    Kind("short_card", r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){12,14}(?![0-9])", _short_card_ok, score=0.4,
         context=r"(?i)\b(card|visa|amex|credit|debit|karte|carte|tarjeta)\b"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", score=0.4,
         context=r"(?i)\b(ssn|social security|identity|tax id)\b"),
    Kind("secret", r"\b(?:AKIA[0-9A-Z]{16}\b|password=[^\s]++)", score=0.9),
)
_FOUND = "array<struct<start:int,end:int,value:string,around:string>>"


def _matches(text: Column, kind: Kind, body: Callable[[Column, Column], Column], none: Column) -> Column:
    """``body(matches, pieces between them)``, or ``none`` for a text without any."""
    def found(matches: Column) -> Column:
        return F.when(F.size(matches) == 0, none).otherwise(
            let(F.split(text, kind.pattern, -1), lambda pieces: body(matches, pieces)))

    searched = let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), found)
    return F.when(F.contains(text, F.lit(kind.needs)), searched).otherwise(none) if kind.needs else searched


def _around(pieces: Column, i: Column) -> Column:
    return F.concat(F.right(F.get(pieces, i), F.lit(CONTEXT_CHARS)), F.lit(" | "),
                    F.left(F.get(pieces, i + 1), F.lit(CONTEXT_CHARS)))


def _accepted(kind: Kind, value: Column, around: Column) -> Column:
    """The span's score, or null if it isn't personal data."""
    score = F.lit(kind.score)
    if kind.context:
        score = score + F.when(around.rlike(kind.context), kind.bonus).otherwise(0.0)
    return F.when((kind.valid(value) if kind.valid else F.lit(True)) & (score >= MIN_SCORE), score)


def spans_of(text: Column, kind: Kind) -> Column:
    """``array<struct<kind, start, end, score>>`` of one kind in text order; code points, end exclusive."""
    def placed(matches: Column, pieces: Column) -> Column:
        lengths = F.transform(matches, lambda m, i: F.length(F.get(pieces, i)) + F.length(m))
        return let(let(lengths, lambda n: running(n, lambda a, b: a + b)), lambda ends: F.transform(matches, lambda m, i: F.struct(
            (F.get(ends, i) - F.length(m)).alias("start"), F.get(ends, i).alias("end"), m.alias("value"),
            _around(pieces, i).alias("around"))))

    found = _matches(text, kind, placed, F.array().cast(_FOUND))
    scored = F.transform(found, lambda x: F.struct(
        F.lit(kind.name).alias("kind"), x["start"].alias("start"), x["end"].alias("end"),
        _accepted(kind, x["value"], x["around"]).alias("score")))
    return F.filter(scored, lambda x: x["score"].isNotNull())


def _outside(spans: Column, base: Column) -> Column:
    """Those of ``spans`` that don't lie inside one of ``base``, in their order.

    All are sorted by start; a span lies inside a base one if those that start
    no later reach its end.
    """
    def marked(of: Column, later: int) -> Column:
        return F.transform(of, lambda x, i: F.struct(
            x["start"].alias("start"), F.lit(later).alias("later"), i.alias("i"), x["end"].alias("end")))

    def kept(every: Column) -> Column:
        ends = F.transform(every, lambda x: F.when(x["later"] == 0, x["end"]).otherwise(0))
        return let(let(ends, lambda e: running(e, F.greatest)), lambda reach: F.filter(
            every, lambda x, i: (x["later"] == 1) & (F.get(reach, i) < x["end"])))

    places = F.sort_array(F.transform(let(F.sort_array(F.concat(marked(base, 0), marked(spans, 1))), kept), lambda x: x["i"]))
    return F.when((F.size(spans) == 0) | (F.size(base) == 0), spans).otherwise(F.transform(places, lambda i: F.get(spans, i)))


def find_personal_data(
    docs: DataFrame, base: tuple[Kind, ...] = BASE_KINDS, more: tuple[Kind, ...] = MORE_KINDS
) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id``, ``base_spans`` and ``more_spans``.

    Both are arrays of (kind, start, end, score), by kind in the order given
    and then by start; further spans inside a base one are left out. A null text counts as empty. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        F.concat(*[spans_of(text, k) for k in base]).alias("base_spans"),
        F.concat(*[spans_of(text, k) for k in more]).alias("more_spans"),
    ).withColumn("more_spans", _outside(F.col("more_spans"), F.col("base_spans")))


def masked(text: Column, kinds: tuple[Kind, ...] = BASE_KINDS + MORE_KINDS) -> Column:
    """The text with every accepted span replaced by its kind in angle brackets; null stays null."""
    for kind in kinds:
        text = let(text, lambda t: _masked(t, kind))  # evaluated at once, with this kind
    return text


def _masked(text: Column, kind: Kind) -> Column:
    def rebuilt(matches: Column, pieces: Column) -> Column:
        def part(value: Column, i: Column) -> Column:
            kept = F.when(_accepted(kind, value, _around(pieces, i)).isNull(), value).otherwise(f"<{kind.name}>")
            return F.concat(F.get(pieces, i), kept)

        return F.concat(F.array_join(F.transform(matches, part), ""), F.element_at(pieces, -1))

    return F.when(text.isNotNull(), _matches(text, kind, rebuilt, text))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked; ``n_chars`` follows where it exists."""
    out = docs.withColumn("text", masked(docs["text"]))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Per document the counts of each base kind, a digest of their spans, and all spans."""
    found = find_personal_data(read_table(spark, root, "documents"))
    count = [F.size(F.filter("base_spans", lambda x: x["kind"] == k.name)).cast("long").alias(f"n_{k.name}")
             for k in BASE_KINDS]
    return found.select(
        "doc_id", *count,
        F.sha2(span_list(F.col("base_spans")), 256).alias("base_sha256"),
        span_list(F.concat("base_spans", "more_spans")).alias("spans"),
    )
