"""Personal data in texts: patterns propose, checksums confirm, context scores.

All work is done by Spark's own expressions, row by row. Patterns start only
where a run of fitting characters starts or the last match ended, and take runs
without backtracking, so long texts cost time in proportion to their length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters in an account number, by length, for the countries that issue them.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO FK GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_ACCOUNTS = "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, codes in ACCOUNT_LENGTHS.items())

# What each kind looks like; a match lies between its neighbours without overlap, leftmost first.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # Only the country code is taken, so a number that fails its checksum hides none that starts inside it.
    "iban": rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?=((?:{_ACCOUNTS})(?![A-Za-z0-9])))[A-Z]{{2}}",
}
BASE_KINDS = ("email", "ip", "card", "phone")
# Words that, shortly before a span, make its kind more likely.
CONTEXT = {
    "email": r"(?i)mail|contact|write",
    "ip": r"(?i)\bip\b|address|server|host",
    "card": r"(?i)card|visa|credit|payment|karte|carte|tarjeta",
    "phone": r"(?i)phone|call|mobile|\btel|fax",
    "iban": r"(?i)iban|bank|account|konto|compte|cuenta",
}
CONTEXT_CHARS = 40
_CHECKED_SCORE = {"email": 0.8, "ip": 0.5, "card": 0.8, "phone": 0.6, "iban": 0.9}
_CONTEXT_SCORE = 0.2


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        doubled = 2 * digit
        return total + F.when(i % 2 == 0, digit).when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an international account number leaves the remainder 1."""
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def add(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(turned, i, F.lit(1)))
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) == 1


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return ~F.exists(F.split(match, r"\."), lambda part: (F.length(F.ltrim(part, F.lit("0"))) > 3) | (part.cast("decimal(38,0)") > 255))
    if kind == "card":
        length = F.length(_digits(match))
        return F.when(length.between(12, 19), luhn(_digits(match))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    if kind == "iban":
        return mod_97(F.replace(match, F.lit(" "), F.lit("")))
    return match.isNotNull()


def _spans(text: Column, kind: str) -> Column:
    """Confirmed spans of one kind: its matches, placed by the lengths of what lies between them."""
    pattern = PATTERNS[kind]
    ahead = kind == "iban"  # the span is what the pattern looks ahead to, not only what it takes
    matches = [F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias(name) for group, name in ((0, "taken"), (int(ahead), "match"))[not ahead :]]
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), *matches)
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,`end`:int>>)").alias("spans"))

    def place(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.length(part["match"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        valid = part["match"].isNotNull() & _valid(kind, part["match"])
        if ahead:
            valid = valid & (begin >= F.coalesce(F.get(state["spans"], F.size(state["spans"]) - 1)["end"], F.lit(0)))
        found = F.when(valid, F.concat(state["spans"], span))
        at = begin + F.length(part["taken"]) if ahead else end
        return F.struct(at.alias("at"), found.otherwise(state["spans"]).alias("spans"))

    return F.aggregate(parts, start, place, lambda state: state["spans"])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(docs: DataFrame) -> DataFrame:
    """The personal data in every text of ``docs(doc_id, text)``.

    Returns ``doc_id``, the number of spans of each base kind (``n_email``,
    ``n_ip``, ``n_card``, ``n_phone``), ``base_sha256`` (of the list of base
    spans), ``spans`` (all of them as ``kind:start:end``, in code points with
    an exclusive end) and ``scored`` (each with a score from 0 to 1, which
    context words shortly before it raise). A null text counts as empty.
    """
    order = {kind: i for i, kind in enumerate(PATTERNS)}
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))
    for kind in PATTERNS:
        rows = rows.withColumn(f"_{kind}", _spans(F.col("text"), kind))

    def named(kind: str) -> Column:
        return F.transform(
            f"_{kind}", lambda s: F.struct(s["start"].alias("start"), F.lit(order[kind]).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind"))
        )

    def score(span: Column) -> Column:
        begin = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        before = F.substring("text", begin + 1, span["start"] - begin)
        value = F.lit(None).cast("double")
        for kind, words in CONTEXT.items():
            scored = F.lit(_CHECKED_SCORE[kind]) + F.when(before.rlike(words), min(_CONTEXT_SCORE, 1 - _CHECKED_SCORE[kind])).otherwise(0.0)
            value = F.when(span["kind"] == kind, scored).otherwise(value)
        return value

    rows = rows.withColumn("_base", F.array_sort(F.concat(*[named(k) for k in BASE_KINDS])))
    rows = rows.withColumn("_all", F.array_sort(F.concat("_base", *[named(k) for k in PATTERNS if k not in BASE_KINDS])))
    return rows.select(
        "doc_id",
        *[F.size(f"_{k}").cast("bigint").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(_listed(F.col("_base")), 256).alias("base_sha256"),
        _listed(F.col("_all")).alias("spans"),
        F.transform("_all", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.round(score(s), 3).alias("score"))).alias("scored"),
    )
