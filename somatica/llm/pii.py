"""Personal data in text: patterns propose, checksums confirm, context scores.

Everything is a column expression, so the search runs where the text is read.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before a span in which context words are looked for.
CONTEXT_CHARS = 40
#: Matches whose places are added up together; keeps that linear in long texts.
RUN = 256

#: What a search returns for each find.
SPAN = "struct<start:int,`order`:int,`end`:int,kind:string,text:string,score:double>"

OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def passes_mod97(span: Column) -> Column:
    """The check of account numbers: letters count from A = 10, the remainder is 1."""
    code = F.regexp_replace(span, " ", "")
    turned = F.split(F.concat(F.substring(code, 5, 64), F.substring(code, 1, 4)), "")
    value = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    step = lambda rest, c: F.when(c == "", rest).otherwise((rest * F.when(c.between("0", "9"), 10).otherwise(100) + value(c)) % 97)
    return F.aggregate(turned, F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``hint`` is a string without which no text can match.  Patterns are
    possessive, so long texts cost linear time and no stack.  ``score`` is
    that of a span on its own, and a ``context`` word before it adds 0.2.
    """

    name: str
    pattern: str
    score: float
    context: str
    hint: str = ""

    def confirmed(self, span: Column) -> Column:
        if self.name == "ip":
            return span.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
        if self.name == "card":
            return F.length(digits(span)).between(14, 19) & F.call_function("luhn_check", digits(span))
        if self.name == "phone":
            return F.length(digits(span)).between(10, 15)
        if self.name == "iban":
            return F.length(F.regexp_replace(span, " ", "")).between(15, 34) & passes_mod97(span)
        return F.lit(True)


#: Characters of an account number by country.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}


def account_pattern() -> str:
    """Account numbers end at their country's length, whatever capitals or digits follow.

    Those of other countries or lengths go on as far as they can, but not into
    the next number.
    """
    rest = lambda n: rf"(?: ?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (rf" ?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")
    known = "|".join(rf"(?:{countries})[0-9]{{2}}{rest(n)}" for n, countries in ACCOUNT_LENGTHS.items())
    known = rf"(?:{known})(?![A-Za-z0-9])"
    other = rf"[A-Z]{{2}}[0-9]{{2}}(?:(?! {known}) ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?(?![A-Za-z0-9])"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{known}|{other})"


LOCAL = "[A-Za-z0-9._%+-]"
KINDS = (
    Kind("email", rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.8, "mail|contact|write", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, "ip|address|host|server", "."),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", 0.7, "card|credit|visa|pay"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.7, "phone|call|tel|mobile", "+"),
    Kind("iban", account_pattern(), 0.8, "iban|account|bank"),
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, for use inside lambdas."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def spans_of(text: Column, order: int, kind: Kind) -> Column:
    """All confirmed spans of a kind: start, order, end, kind, text and score."""
    # The text between the matches gives their places.
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    pairs = F.arrays_zip(matches.alias("match"), F.split(text, kind.pattern, -1).alias("gap"))

    def describe(at: Column, pair: Column) -> Column:
        near = F.lower(F.right(pair["gap"], F.lit(CONTEXT_CHARS))).rlike(rf"\b(?:{kind.context})")
        start = at + F.length(pair["gap"])
        return F.struct(
            start.alias("start"),
            F.lit(order).alias("order"),
            (start + F.length(pair["match"])).alias("end"),
            F.lit(kind.name).alias("kind"),
            pair["match"].alias("text"),
            (F.lit(kind.score) + F.when(near, 0.2).otherwise(0.0)).alias("score"),
        )

    def place(state: Column, pair: Column) -> Column:
        after = state["at"] + F.length(pair["gap"]) + F.length(pair["match"])
        return F.struct(after.alias("at"), F.concat(state["spans"], F.array(describe(state["at"], pair))).alias("spans"))

    def place_run(state: Column, run: Column) -> Column:
        start = F.struct(state["at"].alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
        keep = lambda done: F.struct(
            done["at"].alias("at"),
            F.concat(state["runs"], F.array(F.filter(done["spans"], lambda s: kind.confirmed(s["text"])))).alias("runs"),
        )
        return F.aggregate(run, start, place, keep)

    def locate(found: Column) -> Column:
        last = F.floor((F.size(found) - 1) / RUN).cast("int")
        runs = F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(found, k * RUN + 1, RUN))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("runs"))
        return F.aggregate(runs, start, place_run, lambda done: F.flatten(done["runs"]))

    # The text after the last match has a gap but no match.
    found = F.filter(pairs, lambda p: p["match"].isNotNull())
    possible = text.contains(kind.hint) if kind.hint else F.lit(True)
    return F.when(possible & text.rlike(kind.pattern), bind(found, locate))


def with_personal_data(
    df: DataFrame, text: str = "text", spans: str = "spans", kinds: tuple[Kind, ...] = KINDS, least_score: float = 0.0
) -> DataFrame:
    """Add the column ``spans``: personal data of the whole text, by place and kind.

    Places count code points from 0, and ends are exclusive.  Each kind's
    matches are the leftmost that do not overlap; those that fail their check
    are dropped, and so are those whose score is below ``least_score``: words
    like 'call' or 'card' shortly before a match raise its score.  Null and
    empty texts have no spans.  An existing column ``spans`` is replaced.
    """
    filled = F.coalesce(F.col(text), F.lit(""))
    found = [F.coalesce(spans_of(filled, k, kind), F.array().cast(f"array<{SPAN}>")) for k, kind in enumerate(kinds)]
    ordered = F.array_sort(F.concat(*found))
    return df.withColumn(spans, F.filter(ordered, lambda s: s["score"] >= least_score) if least_score > 0 else ordered)


def with_masked_text(df: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Replace each span in ``spans`` by its kind in brackets; drop ``spans``.

    Of overlapping spans the first hides the part that follows it.
    """
    whole = F.col(text)
    none = F.array().cast("array<string>")

    def hide_run(state: Column, run: Column) -> Column:
        # The part of the text that a run covers is cut out once, so that no span is sought from the text's start.
        first = state["at"]
        last = F.greatest(first, F.array_max(F.transform(run, lambda s: s["end"])))

        def fill(part: Column) -> Column:
            def hide(done: Column, span: Column) -> Column:
                gap = F.substring(part, done["at"] - first + 1, F.greatest(F.lit(0), span["start"] - done["at"]))
                mark = F.when(span["start"] >= done["at"], F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise("")
                return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["parts"], F.array(gap, mark)).alias("parts"))

            start = F.struct(first.alias("at"), none.alias("parts"))
            return F.aggregate(run, start, hide, lambda done: F.array_join(done["parts"], ""))

        filled = bind(F.substring(whole, first + 1, last - first), fill)
        return F.struct(last.alias("at"), F.concat(state["parts"], F.array(filled)).alias("parts"))

    def join(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substring(whole, done["at"] + 1, F.length(whole)))

    runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(spans) - 1) / RUN).cast("int")), lambda k: F.slice(spans, k * RUN + 1, RUN))
    start = F.struct(F.lit(0).alias("at"), none.alias("parts"))
    masked = F.when(F.size(spans) > 0, F.aggregate(runs, start, hide_run, join)).otherwise(whole)
    return df.withColumn(text, masked).drop(spans)
