"""Personal data in texts: strict patterns, and bootstrapped contexts that discover more numbers.

Emails, IP addresses, card and phone numbers that pass their checks are the seeds. The one or two words
before a seed are lexical patterns. Patterns and the values they precede form a graph: a pattern's confidence is
the share of its distinct values that are known for a kind, and values behind confident patterns become known in
turn, for a few rounds. Values of a fitting form that no strict pattern accepts are found this way, such as
phone numbers without a country code after words that usually precede phone numbers, or spelled-out emails.

Everything is made of Spark's own functions. Texts are read once; only matches with a little context move on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitpath.llm.common import saved

#: Kinds in the order that breaks ties between spans with the same start.
KINDS = ["email", "ip", "card", "phone"]

#: Guards and possessive repeats keep the search linear in very long runs; they accept the same matches.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?=[0-9](?:[ -]?[0-9]){6})[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_BYTE = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?![0-9])"
_HEX = "[0-9A-Fa-f]"
_NAME = "[A-Za-z0-9-]++"
_DIGITS = r"(?:[0-9]++|\([0-9]++\)(?=[ ./-]?[0-9]))"
#: Forms that count only in a fitting context, tried in this order.
LOOSE = "|".join([
    # IP addresses of version 6, and of version 4 with bracketed dots or a masked part
    rf"(?<![0-9A-Za-z:.])(?=:*{_HEX})(?={_HEX}{{0,4}}(?::{_HEX}{{1,4}}){{0,6}}::|(?:{_HEX}{{1,4}}:){{7}}{_HEX})[0-9A-Fa-f:]{{3,39}}+(?![0-9A-Za-z:])",
    rf"(?<![0-9.])(?=[0-9.]{{1,12}}+[\[(xX*]){_BYTE}(?:(?:\.|\[\.\]|\(\.\))(?:{_BYTE}|[xX*]{{1,3}}+)){{3}}",
    # emails without a dot, or with "at" and "dot" spelled out
    rf"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++(?:@{_NAME}(?:\.{_NAME})*+"
    rf"| ?[\[(](?i:at)[\])] ?{_NAME}(?:(?:\.| ?[\[(](?i:dot)[\])] ?){_NAME})++| (?i:at) {_NAME}(?: (?i:dot) {_NAME})++)",
    # numbers with brackets, dots and slashes
    rf"(?=(?:[ (]{{0,2}}[0-9][) ./-]{{0,3}}){{7}}){_DIGITS}(?:(?: / |[ ./-])?+{_DIGITS})*+",
])
PATTERNS["loose"] = LOOSE
#: Digits that a number found by its context may have.
DIGITS = {"card": (12, 19), "phone": (7, 15)}
CONTEXT = 48


def digits(value: str) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_check(kind: str) -> Column:
    """True if the text in column ``value`` is valid for its kind."""
    size = F.length(digits("value"))
    if kind == "ip":
        return F.forall(F.split("value", r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return size.between(12, 19) & F.call_function("luhn_check", digits("value"))
    return size.between(9, 15) if kind == "phone" else F.lit(kind == "email")


def matches(text: Column, kind: str) -> Column:
    """The matches in order, each with the length and the end of the text since the match before."""
    pairs = F.zip_with(
        F.split(text, PATTERNS[kind], -1),
        F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0)),
        lambda gap, value: F.struct(
            F.char_length(gap).alias("gap"), F.right(gap, F.lit(CONTEXT)).alias("before"), value.alias("value")
        ),
    )
    return F.filter(pairs, lambda m: m["value"].isNotNull())


def located(found: DataFrame, kind: str) -> DataFrame:
    """A row per match: row, kind, start and end in code points, value, and whether it passes its check."""
    size = F.char_length("value")
    rows = found.select("row", F.posexplode(kind).alias("number", "match")).select("row", "number", "match.*")
    until = Window.partitionBy("row").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + size).over(until)
    return rows.select(
        "row",
        F.lit(kind).alias("kind"),
        (end - size).alias("start"),
        end.alias("end"),
        "value",
        "before",
        passes_check(kind).alias("strict"),
    )


def with_patterns(spans: DataFrame) -> DataFrame:
    """A row per span and lexical pattern: the last word, and the last two words, before it on its line."""
    line = F.lower(F.regexp_extract("before", r"([^\n]*)$", 1))
    words = F.filter(F.split(line, r"[^\p{L}]+"), lambda w: w != "")
    one, two = F.slice(words, -1, 1), F.slice(words, -2, 2)
    found = F.when(F.size(words) > 1, F.array(F.array_join(one, " "), F.array_join(two, " ")))
    return spans.withColumn("pattern", F.explode(found.when(F.size(words) == 1, F.array(F.array_join(one, " ")))))


def item() -> Column:
    """One spelling for all forms of a value: the digits of a number, or an address in lower case with @ and dots."""
    address = F.regexp_replace(F.lower("value"), r" ?[\[(]at[\])] ?| at ", "@")
    address = F.regexp_replace(address, r" ?[\[(](?:dot|\.)[\])] ?| dot ", ".")
    number = F.col("kind").isin("card", "phone") | ((F.col("kind") == "loose") & ~F.col("value").rlike(r"[^0-9 ()./-]|\(\.\)"))
    return F.when(number, digits("value")).otherwise(address)


def fits(kind: str) -> Column:
    """True if the text in column ``item`` has the form of the kind."""
    if kind in DIGITS:
        low, high = DIGITS[kind]
        return F.col("item").rlike(f"^[0-9]{{{low},{high}}}$")
    return F.col("item").contains("@") if kind == "email" else F.col("item").rlike("^[^@]*[.:][^@]*$")


def fits_column(name: str) -> Column:
    """True if ``item`` has the form of the kind in the column ``name``."""
    found = F.lit(False)
    for kind in KINDS:
        found = found | ((F.col(name) == kind) & fits(kind))
    return found


def apart(spans: DataFrame, better: Column) -> DataFrame:
    """``spans`` without those that overlap a ``better`` one and are not ``better`` themselves."""
    until = lambda *order: Window.partitionBy("row").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    marked = spans.select(
        "*",
        better.alias("better"),
        F.max(F.when(better, F.col("end"))).over(until("start", "kind")).alias("end_before"),
        F.min(F.when(better, F.col("start"))).over(until(F.desc("start"), F.desc("kind"))).alias("start_after"),
    )
    free = (F.coalesce("end_before", "start") <= F.col("start")) & (F.coalesce("start_after", "end") >= F.col("end"))
    return marked.where(F.col("better") | free).select(spans.columns)


def confident_patterns(edges: DataFrame, confidence: float, support: int, rounds: int) -> DataFrame:
    """(``pattern``, ``kind``) pairs that reliably precede a kind.

    ``edges`` holds distinct (pattern, item, seed kind or null). Per round, patterns are scored on the known
    items, and the items behind confident patterns become known.
    """
    edges = saved(edges, "pattern-graph")
    known = edges.where("kind is not null").select("item", "kind").distinct()
    total = edges.groupBy("pattern").agg(F.count_distinct("item").alias("total"))
    plain = edges.select("pattern", "item").distinct()
    for turn in range(rounds):
        hits = plain.join(known, "item").groupBy("pattern", "kind").agg(F.count("*").alias("hits"))
        good = hits.join(total, "pattern").where((F.col("hits") >= support) & (F.col("hits") >= confidence * F.col("total")))
        good = saved(good.select("pattern", "kind"), "patterns")
        if turn + 1 < rounds:
            more = plain.join(good, "pattern").where(fits_column("kind")).select("item", "kind")
            known = saved(known.unionAll(more).distinct(), "known-items")
    return good


def find_personal_data(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    confidence: float = 0.6,
    support: int = 5,
    rounds: int = 3,
) -> DataFrame:
    """Every document's id and ``spans``, an array of (start, rank, kind, end, strict) in order.

    Positions count code points and ends are exclusive. ``strict`` marks the matches of the fixed patterns; the
    others were found by their context and overlap no strict span. A pattern needs ``support`` distinct known
    values. Null and empty texts have no spans; repeated rows and null ids keep their rows; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = saved(
        docs.select(
            F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), *(matches(text, k).alias(k) for k in PATTERNS)
        ),
        "matches",
    )
    spans = located(found, KINDS[0])
    for kind in [*KINDS[1:], "loose"]:
        spans = spans.unionAll(located(found, kind))
    spans = spans.withColumn("item", item())
    possible = fits("email") | fits("ip") | fits("card") | fits("phone")
    spans = spans.where(F.col("strict") | (F.col("kind").isin("card", "loose") & possible))
    # a loose form replaces the parts of it that look like a card number
    spans = apart(apart(spans, F.col("strict")), F.col("strict") | (F.col("kind") == "loose"))
    spans = saved(spans, "spans")

    near = saved(with_patterns(spans), "contexts")
    edges = near.select("pattern", "item", F.when(F.col("strict"), F.col("kind")).alias("kind")).distinct()
    good = confident_patterns(edges, confidence, support, rounds).withColumnRenamed("kind", "guess")
    new = near.where("not strict").join(good, "pattern").where(fits_column("guess"))
    new = new.groupBy("row", "start", "end").agg(F.min("guess").alias("kind"), F.lit(False).alias("strict"))

    columns = ["row", "start", "end", "kind", "strict"]
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    every = spans.where("strict").select(columns).unionAll(new.select(columns))
    every = every.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", rank.alias("rank"), "kind", "end", "strict"))).alias("spans"))
    none = F.array().cast(every.schema["spans"].dataType)
    return found.select("row", "id").join(every, "row", "left").select(
        F.col("id").alias(id_col), F.coalesce("spans", none).alias("spans")
    )
