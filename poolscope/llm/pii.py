"""Find and mask personal data in texts, with column expressions only.

A pattern proposes spans, a validator (Luhn, mod-97, number ranges, digit
counts) confirms them, and words just before a span raise its score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope.sources.tables import read_table

# Written so that one pass over a text takes linear time: a match can only
# start where a run of its characters starts, and runs are never given back.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)(?![A-Za-z0-9])"
SSN = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

CONTEXT_CHARS = 40
# Matches that are gathered together, and characters of the parts that a masked text is cut from.
BLOCK, PART_CHARS = 64, 256
SPANS = "array<struct<start:bigint,end:bigint,text:string,near:string>>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _letter_value(char: Column) -> Column:
    return F.when(char >= "A", F.ascii(char) - 55).otherwise(F.ascii(char) - 48)


def luhn(text: Column) -> Column:
    """Whether the digits of a text pass the Luhn check."""
    backwards = F.split(F.reverse(_digits(text)), "")
    doubled = F.transform(F.filter(backwards, lambda c: c != ""), lambda c, i: F.when(
        i % 2 == 0, c.cast("int")).otherwise((c.cast("int") * 2) % 10 + F.floor(c.cast("int") / 5).cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


def mod_97(text: Column) -> Column:
    """Whether an account number passes the mod-97 check."""
    packed = F.regexp_replace(text, " ", "")
    turned = F.concat(F.substr(packed, F.lit(5)), F.substring(packed, 1, 4))
    values = F.transform(F.filter(F.split(turned, ""), lambda c: c != ""), _letter_value)
    return F.aggregate(values, F.lit(0), lambda a, v: (a * F.when(v > 9, 100).otherwise(10) + v) % 97) == 1


def _byte_parts(text: Column) -> Column:
    """Whether all dot-separated numbers are at most 255, however many zeros they start with."""
    return F.forall(F.split(text, "\\."), lambda p: F.ltrim(p, F.lit("0")).rlike("^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def _phone_digits(text: Column) -> Column:
    return F.length(_digits(text)).between(9, 15)


# kind, pattern, text that must occur, validator, score, context words, score with one of them near.
# A span counts from a score of 0.5: the first four kinds always do, a social security number only in context.
KINDS = [
    ("email", EMAIL, "@", None, 0.9, "mail|contact|write", 1.0),
    ("ip", IP, ".", _byte_parts, 0.6, r"\bip\b|address|server|host", 0.9),
    ("card", CARD, None, luhn, 0.7, "card|visa|master|credit|payment", 1.0),
    ("phone", PHONE, "+", _phone_digits, 0.7, "phone|call|tel|mobile|fax", 1.0),
    ("iban", IBAN, None, mod_97, 0.9, "iban|bank|account", 1.0),
    ("ssn", SSN, "-", None, 0.3, r"\bssn\b|social security", 0.9),
]
BASE_KINDS = 4


def _scan(items: Column, start: Column, step, empty: Column) -> Column:
    """Pass a state through an array and gather what each item yields.

    ``step`` maps state and item to the next state and the item's yield.
    Adding to an array copies it, so yields are gathered in blocks and the
    blocks joined at the end; the time then grows with the number of items.
    """
    def blocks(known: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(known) - 1) / BLOCK).cast("int")), lambda i: F.slice(known, i * BLOCK + 1, BLOCK))

    def in_block(done: Column, item: Column) -> Column:
        state, found = step(done["state"], item)
        return F.struct(state.alias("state"), F.concat(done["found"], F.array(found)).alias("found"))

    def by_block(done: Column, block: Column) -> Column:
        return F.aggregate(block, F.struct(done["state"].alias("state"), empty.alias("found")), in_block,
                           lambda last: F.struct(last["state"].alias("state"), F.concat(done["found"], F.array(last["found"])).alias("found")))

    def gathered(known: Column) -> Column:
        none = F.filter(F.array(empty), lambda x: F.lit(False))
        return F.when(F.size(known) > 0, F.aggregate(blocks(known), F.struct(start.alias("state"), none.alias("found")), by_block,
                                                     lambda done: F.flatten(done["found"]))).otherwise(empty)

    # As the argument of a function, the array is computed once, not for every block.
    return F.transform(F.array(items), gathered)[0]


def _find(text: Column, pattern: str) -> Column:
    """All matches with their places in code points and the ``CONTEXT_CHARS`` characters before them.

    The pieces between matches come from a split, so places are running sums
    of lengths.  The characters before a match may include earlier matches, so
    one context word serves a whole list.
    """
    pieces = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                        lambda gap, hit: F.struct(F.length(gap).cast("long").alias("gap"), F.right(gap, F.lit(CONTEXT_CHARS)).alias("near"), hit.alias("hit")))

    def place(done: Column, piece: Column) -> tuple[Column, Column]:
        begin = done["at"] + piece["gap"]
        end = begin + F.length(piece["hit"])
        near = F.right(F.concat(done["last"], piece["near"]), F.lit(CONTEXT_CHARS))
        return (F.struct(end.alias("at"), F.right(F.concat(near, piece["hit"]), F.lit(CONTEXT_CHARS)).alias("last")),
                F.struct(begin.alias("start"), end.alias("end"), piece["hit"].alias("text"), near.alias("near")))

    matches = F.filter(pieces, lambda piece: piece["hit"].isNotNull())
    return _scan(matches, F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("last")), place, F.array().cast(SPANS))


def _confirm(spans: Column, order: int) -> Column:
    kind, _, _, valid, score, words, raised = KINDS[order]
    kept = F.filter(spans, lambda s: valid(s["text"])) if valid else spans
    scored = F.transform(kept, lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"),
        F.when(F.lower(s["near"]).rlike(words), raised).otherwise(score).alias("score")))
    return F.filter(scored, lambda s: s["score"] >= 0.5)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``found`` to the documents: an array of struct<start, rank, end, kind, score> by place.

    The input row comes back whole as the struct ``doc``, so no column can
    clash.  A null or empty text has no spans, an empty table no rows, and
    repeated rows are judged alike.  Places count code points; the end is
    exclusive.
    """
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    rows = docs.select(F.struct("*").alias("doc"))
    proposed = rows.select("doc", *(
        (F.when(F.contains(text, F.lit(sign)), _find(text, pattern)).otherwise(F.array().cast(SPANS)) if sign else _find(text, pattern)).alias(kind)
        for kind, pattern, sign, *_ in KINDS))
    confirmed = proposed.select("doc", *(_confirm(F.col(k[0]), i).alias(k[0]) for i, k in enumerate(KINDS)))
    return confirmed.select("doc", F.array_sort(F.concat(*(k[0] for k in KINDS))).alias("found"))


def mask(text: Column, found: Column) -> Column:
    """The text with each found span replaced by its kind in brackets; overlapping spans share one."""
    # Cutting a long string costs the way to the place, so cuts are made from short parts of it.
    parts = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PART_CHARS}}}"), F.lit(0))
    start = F.struct(F.lit(0).cast("long").alias("at"), parts.alias("parts"))
    last = F.struct(F.length(text).cast("long").alias("start"), F.lit(None).cast("int").alias("rank"), F.lit(None).cast("long").alias("end"),
                    F.lit(None).cast("string").alias("kind"), F.lit(None).cast("double").alias("score"))

    def replace(done: Column, span: Column) -> tuple[Column, Column]:
        begin, size = done["at"], span["start"] - done["at"]
        first = F.floor(begin / PART_CHARS)
        covering = F.slice(done["parts"], (first + 1).cast("int"), (F.floor((span["start"] - 1) / PART_CHARS) - first + 1).cast("int"))
        before = F.when(size > 0, F.substr(F.array_join(covering, ""), (begin - first * PART_CHARS + 1).cast("int"), size.cast("int"))).otherwise("")
        tag = F.coalesce(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")), F.lit(""))
        return (F.struct(F.greatest(begin, span["end"]).alias("at"), done["parts"].alias("parts")),
                F.when(size < 0, "").otherwise(F.concat(before, tag)))

    masked = F.array_join(_scan(F.concat(found, F.array(last)), start, replace, F.array().cast("array<string>")), "")
    return F.when(F.size(found) > 0, masked).otherwise(text)


def masked(docs: DataFrame) -> DataFrame:
    """The documents with personal data masked, and ``n_chars`` to match if there is one."""
    found = find_personal_data(docs).select("doc", mask(F.col("doc.text"), F.col("found")).alias("masked"))
    new = {"text": F.col("masked"), "n_chars": F.length("masked").cast("long")}
    return found.select(*(new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count(kind: int) -> Column:
    return F.size(F.filter("found", lambda s: s["rank"] == kind)).cast("long")


def locate_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Count and locate personal data in every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_personal_data(docs).select("doc.doc_id", "found")
    counts = [_count(i).alias(f"n_{KINDS[i][0]}") for i in range(BASE_KINDS)]
    base = F.filter("found", lambda s: s["rank"] < BASE_KINDS)
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"),
                        F.transform("found", lambda s: s["score"]).alias("scores"))
