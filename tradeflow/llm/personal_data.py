"""Personal data in texts: patterns propose spans, checks confirm them, nearby words score them.

Everything is a column expression.  Patterns use possessive quantifiers, so that a long
run of letters or digits is read once and not once per start.  A match's place follows from
the lengths of the stretches between the matches.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
"""Characters before a match that are searched for words that speak for it."""
CONTEXT_BONUS = 0.3
LEAST_SCORE = 0.6
"""Score below which an optional span is dropped."""


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _mod_97(match: Column) -> Column:
    """Whether an account number's letters and digits, country moved to the end, leave 1 modulo 97."""
    plain = F.regexp_replace(match, " ", "")
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, char: F.when(char == "", rest).otherwise(
        step(rest, char))) == 1


ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD TG",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
"""Characters of an account number by its country."""


def _account_pattern() -> str:
    """Account numbers, plain or in groups of four, each as long as its country's are.

    The length ends a match where the number ends, whatever word follows.  Only countries that are not
    listed take all groups that come.
    """
    forms = []
    for length, countries in ACCOUNT_LENGTHS.items():
        groups, rest = divmod(length - 4, 4)
        forms.append(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}"
                     + (rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""))
    listed_countries = "|".join(ACCOUNT_LENGTHS.values()).replace(" ", "|")
    forms.append(rf"(?!{listed_countries})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}+(?:\x20?[A-Z0-9]{{1,3}}+)?+")
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(forms)})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """``always``: its confirmed spans are reported whatever the score."""

    name: str
    pattern: str
    confirm: object
    score: float
    context: str
    always: bool = True


KINDS = [
    # A match can begin in the middle of a run only where the match before it ended.
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.7, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
         lambda m: m.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"), 0.5, "ip|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++",
         lambda m: F.length(_digits(m)).between(16, 19) & F.call_function("luhn_check", _digits(m)), 0.6, "card|credit|visa|pay"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda m: F.length(_digits(m)).between(8, 15), 0.6, "phone|tel|call|mobile"),
    Kind("iban", _account_pattern(), _mod_97, 0.6, "iban|account|bank", always=False),
    # Many numbers look like this: only a word nearby tells that it is a tax number.
    Kind("tax_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda m: ~m.rlike("^(?:000|666|9)|-00-|0000$"), 0.4,
         "ssn|social security|tax", always=False),
]
BASE_KINDS = [kind.name for kind in KINDS if kind.always]
RUN = 256


def _running(gaps: Column) -> Column:
    """The sums of an int array up to each element, in one pass.

    Every step copies the array that it extends, so the sums are collected in runs of ``RUN``.
    """
    start = F.struct(F.array().cast("array<array<int>>").alias("done"), F.array().cast("array<int>").alias("run"),
                     F.lit(0).alias("last"))

    def add(state: Column, x: Column) -> Column:
        total, full = state["last"] + x, F.size(state["run"]) == RUN
        return F.struct(F.when(full, F.concat(state["done"], F.array(state["run"]))).otherwise(state["done"]).alias("done"),
                        F.when(full, F.array(total)).otherwise(F.concat(state["run"], F.array(total))).alias("run"),
                        total.alias("last"))
    return F.aggregate(gaps, start, add, lambda state: F.flatten(F.concat(state["done"], F.array(state["run"]))))


def _spans(kind: Kind, between: Column, matches: Column) -> Column:
    """Confirmed spans of one kind: kind, start, end (code points, end exclusive) and score."""
    lengths = F.zip_with(F.slice(between, 1, F.size(matches)), matches, lambda gap, m: F.length(gap) + F.length(m))
    rows = F.arrays_zip(_running(lengths).alias("end"), matches.alias("match"), between.alias("gap"))

    def span(row: Column) -> Column:
        near = F.lower(F.right(row["gap"], F.lit(CONTEXT_CHARS))).rlike(kind.context)
        return F.struct(F.lit(kind.name).alias("kind"), (row["end"] - F.length(row["match"])).alias("start"),
                        row["end"].alias("end"),
                        F.round(kind.score + F.when(near, CONTEXT_BONUS).otherwise(0.0), 2).alias("score"))
    confirmed = F.filter(rows, lambda row: row["match"].isNotNull() & kind.confirm(row["match"]))
    spans = F.transform(confirmed, span)
    return spans if kind.always else F.filter(spans, lambda s: s["score"] >= LEAST_SCORE)


def find_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with a column ``personal_data``: array of (kind, start, end, score), by kind and start.

    Matches of one kind are leftmost and don't overlap; those of different kinds may.  A null text has none.
    """
    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    found = documents
    for kind in KINDS:
        found = found.withColumn(f"__{kind.name}_matches", F.regexp_extract_all(
            F.coalesce(text, F.lit("")), F.lit(kind.pattern), F.lit(0)))
    spans = [F.when(F.size(f"__{kind.name}_matches") > 0, _spans(kind, F.split(text, kind.pattern, -1), F.col(f"__{kind.name}_matches")))
             .otherwise(none) for kind in KINDS]
    return (found.withColumn("personal_data", reduce(F.concat, spans))
            .drop(*(f"__{kind.name}_matches" for kind in KINDS)))


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
