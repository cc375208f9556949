"""Personal data, and the terms that give it away.

Personal data is found by pattern: e-mail addresses, IP addresses, card
numbers and phone numbers.  Other words can disclose the same entity: if a
word hardly occurs but near one address, whoever reads the word knows the address.
How much a term tells is its pointwise mutual information with the entity, as
a share of all the information that the entity holds; corpus counts estimate
both.  Terms that tell more than ``DISCLOSURE`` are removed wherever they stand.

All of it is DataFrame expressions; text is only ever scanned, not shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.tables import settled, small_side

DISCLOSURE = 0.8
# A term and an entity must meet in so many different surroundings before their counts say anything.
MIN_CONTEXTS = 2
CONTEXT_CHARS = 80
TERM = r"\p{L}{3,}+"
NOT_TERM = r"[^\p{L}]++"


def _ip_is_valid(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))


def _card_is_valid(match: Column) -> Column:
    """13 to 19 digits that pass the Luhn check."""
    digits = F.split(F.reverse(F.regexp_replace(match, "[ -]", "")), "")
    doubled = lambda digit, place: F.when(place % 2 == 0, digit).when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
    total = F.aggregate(F.transform(digits, lambda d, place: doubled(F.coalesce(d.try_cast("int"), F.lit(0)), place)),
                        F.lit(0), lambda a, b: a + b)
    return F.when(F.size(digits).between(13, 19), total % 10 == 0).otherwise(False)


def _phone_is_valid(match: Column) -> Column:
    return F.length(F.regexp_replace(match, "[^0-9]", "")).between(9, 15)


# Kind, pattern and check of each match.  Possessive repeats and look-behinds change no match; they
# keep long runs of digits or letters linear.  \G lets an address start right after the last one.
KINDS: tuple[tuple[str, str, Callable[[Column], Column]], ...] = (
    ("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
     lambda match: F.lit(True)),
    ("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _ip_is_valid),
    ("card", r"[0-9](?:[\x20-]?[0-9])++", _card_is_valid),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _phone_is_valid),
)
SPAN = "struct<start:int,end:int,value:string,before:string,after:string>"


def _spans(text: Column, pattern: Column, matches: Column) -> Column:
    """Where ``matches`` of ``pattern`` stand in ``text``, in characters, each with the text around it."""
    gaps = F.split(text, pattern, -1)
    parts = F.transform(matches, lambda match, k: F.struct(
        match.alias("value"), F.length(F.get(gaps, k)).alias("gap"), F.right(F.get(gaps, k), F.lit(CONTEXT_CHARS)).alias("before"),
        F.left(F.get(gaps, k + 1), F.lit(CONTEXT_CHARS)).alias("after")))
    end = lambda spans: F.coalesce(F.get(spans, F.size(spans) - 1)["end"], F.lit(0))
    placed = F.aggregate(parts, F.array().cast(f"array<{SPAN}>"), lambda spans, part: F.concat(spans, F.array(F.struct(
        (end(spans) + part["gap"]).alias("start"), (end(spans) + part["gap"] + F.length(part["value"])).alias("end"),
        part["value"].alias("value"), part["before"].alias("before"), part["after"].alias("after")).cast(SPAN))))
    return F.when(F.size(matches) > 0, placed).otherwise(F.array().cast(f"array<{SPAN}>"))


def _described(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` (with a text column ``text``, null taken as empty) plus a column of valid spans for each kind."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select("*", *(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias(f"all_{kind}")
                               for kind, pattern, _ in KINDS))
    def valid_spans(kind: str, pattern: str, valid: Callable[[Column], Column]) -> Column:
        return F.filter(_spans(text, F.lit(pattern), F.col(f"all_{kind}")), lambda s: valid(s["value"])).alias(kind)

    return found.select(*docs.columns, *(valid_spans(*own) for own in KINDS))


def disclosing_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """(term, disclosure) of the terms that tell too much about an entity of ``found``, by the words of all ``docs``.

    All counts are of different texts, so copies of a document change nothing.
    """
    near = found.select("text_hash", F.explode(F.concat(*(kind for kind, _, _ in KINDS))).alias("span")).select(
        "text_hash", F.lower("span.value").alias("entity"), F.lower(F.concat_ws(" ", "span.before", "span.after")).alias("context"))
    near = near.distinct()
    entities = near.groupBy("entity").agg(F.count_distinct("text_hash").alias("times"), F.count_distinct("context").alias("contexts"))
    met = near.join(entities.where(F.col("contexts") >= MIN_CONTEXTS), "entity").select(
        "entity", "times", "text_hash", "context",
        F.explode(F.array_distinct(F.regexp_extract_all("context", F.lit(TERM), F.lit(0)))).alias("term"))
    met = settled(met.groupBy("entity", "times", "term").agg(
        F.count_distinct("text_hash").alias("together"), F.count_distinct("context").alias("contexts")).where(
        F.col("contexts") >= MIN_CONTEXTS))
    terms = small_side(settled(met.select("term").distinct()))
    copies = settled(found.groupBy("text_hash").agg(F.count("*").alias("copies")))
    copied = docs.join(small_side(copies.where("copies > 1")), "text_hash", "left")
    # The copies of a text share one count, so that words need no shuffle by text.
    known = _words(copied, "copies").join(terms, "term").groupBy("term").agg(
        F.round(F.sum(1 / F.coalesce("copies", F.lit(1)))).alias("holders"))
    total = F.lit(float(max(2, copies.count())))
    information = -F.log2(F.least(F.col("times") / total, F.lit(0.5)))
    told = information + F.log2(F.least(F.col("together") / F.col("holders"), F.lit(1.0)))
    return met.join(known, "term").groupBy("term").agg(F.max(told / information).alias("disclosure")).where(
        F.col("disclosure") >= DISCLOSURE)


def _words(docs: DataFrame, *keys: str) -> DataFrame:
    """A row per distinct term of each text."""
    return docs.select(*keys, F.explode(F.array_distinct(F.split(F.lower("text"), NOT_TERM))).alias("term"))


def _terms_by_text(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(doc_id, text_hash, terms) of the texts that hold disclosing terms."""
    return _words(docs, "doc_id", "text_hash").join(small_side(terms), "term").groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_set("term")).alias("terms"))


def _term_pattern(terms: Column) -> Column:
    return F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(terms, "|"), F.lit(r")(?!\p{L})"))


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.col(text_col).cast("string")
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))


def personal_data_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What to remove from every whole text, a row per row of ``docs``.

    Columns: doc_id, the count of each kind (n_email, n_ip, n_card, n_phone, n_term), ``spans`` (kind:start:end,
    comma-joined, in characters with the end exclusive) and ``base_sha256``, the digest of the spans
    without terms.  Null and empty texts have no spans.  Repeated rows are reported each.
    """
    texts = _texts(docs, id_col, text_col)
    found = settled(find_personal_data(texts).drop("text"))
    terms = settled(disclosing_terms(texts, found).select("term"))
    holders = settled(_terms_by_text(texts, terms))
    pattern = _term_pattern(F.col("terms"))
    told = texts.join(small_side(holders), ["doc_id", "text_hash"]).select(
        "doc_id", "text_hash", "text", pattern.alias("pattern"), F.regexp_extract_all("text", pattern, F.lit(0)).alias("all"))
    told = told.select("doc_id", "text_hash", _described("term", _spans(F.col("text"), F.col("pattern"), F.col("all"))).alias("term"))
    told = settled(told.groupBy("doc_id", "text_hash").agg(F.min("term").alias("term")))
    base = F.concat(*(_described(kind, F.col(kind)) for kind, _, _ in KINDS))
    told = small_side(told.withColumnRenamed("doc_id", "told_id").withColumnRenamed("text_hash", "told_hash"))
    return found.join(told, F.col("doc_id").eqNullSafe(F.col("told_id")) & (F.col("text_hash") == F.col("told_hash")), "left").select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind, _, _ in KINDS),
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(base, F.coalesce("term", F.array().cast("array<string>"))), ",").alias("spans"),
        F.coalesce(F.size("term"), F.lit(0)).cast("long").alias("n_term"))


def _merged(spans: Column) -> Column:
    """Spans (start, end, kind) in order, each run of overlapping ones as one span of the first kind listed."""
    kind = "array<struct<start:int,end:int,kind:int>>"
    last = lambda merged: F.get(merged, F.size(merged) - 1)
    joined = lambda merged, s: F.concat(F.slice(merged, 1, F.size(merged) - 1), F.array(F.struct(
        last(merged)["start"].alias("start"), F.greatest(last(merged)["end"], s["end"]).alias("end"),
        F.least(last(merged)["kind"], s["kind"]).alias("kind"))))
    return F.aggregate(F.array_sort(spans), F.array().cast(kind), lambda merged, s: F.when(
        s["start"] < last(merged)["end"], joined(merged, s)).otherwise(F.concat(merged, F.array(s))))


def _without_spans(text: Column, spans: Column) -> Column:
    """``text`` with its ``spans``, which do not overlap, replaced by the names of their kinds."""
    names = F.array(*(F.lit(f"[{kind.upper()}]") for kind, _, _ in KINDS), F.lit("[TERM]"))
    end_before = lambda k: F.coalesce(F.get(spans, k - 1)["end"], F.lit(0))
    parts = F.transform(spans, lambda s, k: F.concat(
        text.substr(end_before(k) + 1, s["start"] - end_before(k)), F.get(names, s["kind"])))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(parts, ""), text.substr(
        end_before(F.size(spans)) + 1, F.length(text)))).otherwise(text)


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with personal data generalised to its kind (``[EMAIL]``) and disclosing terms removed (``[TERM]``).

    Everything is looked for in the original text.  Where matches overlap, as a name within an address does, all
    of them go together.  All other columns and all rows stay as they are; null texts stay null.
    """
    texts = _texts(docs, id_col, text_col)
    found = settled(find_personal_data(texts).drop("text"))
    terms = settled(disclosing_terms(texts, found).select("term"))
    holders = small_side(settled(_terms_by_text(texts, terms).groupBy("text_hash").agg(F.first("terms").alias("terms"))))
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).cast("string").alias("text"))
    rows = find_personal_data(rows.withColumn("text_hash", F.xxhash64("text")).join(holders, "text_hash", "left"))
    pattern = _term_pattern(F.col("terms"))
    rows = rows.withColumn("all_terms", F.when(F.col("terms").isNotNull(), F.regexp_extract_all("text", pattern, F.lit(0))))
    told = F.when(F.col("terms").isNotNull(), _spans(F.col("text"), pattern, F.col("all_terms"))).otherwise(F.array().cast(f"array<{SPAN}>"))

    def of_kind(spans: Column, number: int) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(number).alias("kind")))

    spans = F.concat(*(of_kind(F.col(kind), k) for k, (kind, _, _) in enumerate(KINDS)), of_kind(told, len(KINDS)))
    clean = rows.withColumn("spans", _merged(spans)).select("row", _without_spans(F.col("text"), F.col("spans")).alias("text"))
    return clean.select(*(F.col("text").alias(name) if name == text_col else F.col("row")[name].alias(name) for name in docs.columns))
