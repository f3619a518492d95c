"""Find personal data in texts: four fixed kinds by pattern, and others by learning.

E-mail addresses, IP addresses, payment cards and phone numbers follow rules
(:data:`PATTERNS`, :func:`_valid`).  What else identifies someone, such as access
tokens and account numbers, has no fixed form.  For that, everything that could be such
a *code* is a candidate: runs of letters and digits, groups of them as account numbers
are printed, and whatever follows a word that announces personal codes and a colon or
equals sign (without one, it is mostly prose, as in "key findings"):

1. Three labelers vote on it or abstain: its shape, a gazetteer of words that
   announce personal codes or harmless ones, and the characters around it.
2. Expectation-maximisation estimates from all votes how reliable each labeler is,
   and so how likely a code is personal for every pattern of votes.
3. With these likelihoods as labels, a naive Bayes classifier is trained on features
   that every code has.  It decides.

Candidates are counted by votes and features first, of which there are a few
thousand combinations, so learning costs one pass over the texts.  Everything is
built-in expressions over the row's own text.

Defined results: a null text is empty; a corpus without candidates teaches nothing,
and then only the four kinds are found; repeated rows are handled alike.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.session import checkpoint_dir

# Quantifiers that never give back (++) and the tests of the character before keep
# long runs of one kind of character from being tried again from each of its places.
# The test comes second, since most characters fail the first.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-](?:(?<![A-Za-z0-9._%+-]{2})|(?<=\G.))[A-Za-z0-9._%+-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CODE = "code"
_RUN = r"[A-Za-z0-9_+/=-](?<![A-Za-z0-9_+/=-]{2})(?:(?<=[0-9])|(?=[A-Za-z_+/=-]*+[0-9]))[A-Za-z0-9_+/=-]{6,}+"
# A text without a match of this holds none of the kind.
_NEEDED = {"email": "@", "phone": "[+]", "ip": "[0-9][.][0-9]", "card": "[0-9][0-9 -]{14}"}
# Words before a code, in the languages of the corpus, that announce a personal one.
PERSONAL_WORDS = (
    "token", "secret", "password", "passwort", "clave", "key", "account", "konto", "cuenta", "compte", "iban", "passport",
    "phone", "telefon", "mobile", "fax",
)
# Groups of three or four capital letters and digits, of which the last may be shorter.
_GROUPED = r"(?<![A-Za-z0-9_+/=-])(?=[A-Z]{0,3}[0-9])(?:[A-Z0-9]{4}(?:\x20[A-Z0-9]{4}){2,}+(?:\x20[A-Z0-9]{1,3})?+|[A-Z0-9]{3}(?:\x20[A-Z0-9]{3}){2,}+)(?![A-Za-z0-9_+/=-])"
_ANNOUNCED = (
    r"[^\s\"'<>,;:=](?<=\W.)(?<=\b(?i:" + "|".join(PERSONAL_WORDS) + r")\W?[:=]\W{0,2}.)[^\s\"'<>,;]{2,}[^\s\"'<>,;.:!?)\]]"
)
_CODE_PATTERN = f"{_GROUPED}|{_ANNOUNCED}|{_RUN}"
_NEEDED[CODE] = rf"[0-9]|\b(?i:{'|'.join(PERSONAL_WORDS)})\W?[:=]"
# Words that announce a code that identifies no person.
PUBLIC_WORDS = ("version", "volume", "page", "seite", "isbn", "issn", "doi", "section", "number", "commit", "year")
LABELERS = ("shape", "gazetteer", "context")
FEATURES = ("letters", "size", "before", "after")
MOST_ROUNDS = 30
_SPAN = "array<struct<start:int,end:int,value:string,before:string,after:string>>"


def _with_matches(rows: DataFrame, name: str, kind: str, pattern: str) -> DataFrame:
    """``rows`` with an array ``name`` of all matches in ``_text``, with their places
    (code points, end exclusive) and some of the text around them."""
    matches = F.regexp_extract_all("_text", F.lit(pattern), F.lit(0))
    found = rows.withColumn("_found", F.when(F.col("_text").rlike(_NEEDED[kind]), matches))
    found = found.withColumn("_gaps", F.when(F.size("_found") > 0, F.split("_text", pattern, -1)))

    def add_place(state: Column, match: Column) -> Column:
        start = state["at"] + match["skipped"]
        return F.struct((start + match["length"]).alias("at"), F.concat(state["starts"], start, F.lit(",")).alias("starts"))

    # Appending to a text copies it as well, but costs far less than appending to an array.
    lengths = F.transform("_found", lambda value, i: F.struct(
        F.length(value).alias("length"), F.length(F.get("_gaps", i)).alias("skipped")
    ))
    starts = F.aggregate(lengths, F.struct(F.lit(0).alias("at"), F.lit("").alias("starts")), add_place, lambda state: state["starts"])
    found = found.withColumn("_starts", F.when(F.size("_found") > 0, F.split(starts, ",")))
    spans = F.transform("_found", lambda value, i: F.struct(
        F.get("_starts", i).cast("int").alias("start"), (F.get("_starts", i).cast("int") + F.length(value)).alias("end"),
        value.alias("value"),
        F.right(F.get("_gaps", i), F.lit(24)).alias("before"), F.left(F.get("_gaps", i + 1), F.lit(1)).alias("after"),
    ))
    return found.withColumn(name, F.coalesce(spans, F.array().cast(_SPAN))).drop("_found", "_gaps", "_starts")


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|\z)){4}\z")
    if kind == "phone":
        return F.length(digits).between(8, 15)
    if kind == "card":
        doubled = F.transform(F.split(F.reverse(digits), ""), lambda digit, i: F.when(
            i % 2 == 0, digit.cast("int")
        ).otherwise(2 * digit.cast("int") - F.when(digit >= "5", 9).otherwise(0)))
        luhn = F.aggregate(doubled, F.lit(0), lambda total, n: total + n)
        return F.when(F.length(digits).between(16, 19), luhn % 10 == 0).otherwise(False)
    return F.lit(True)


def _valid_ones(kind: str, spans: Column) -> Column:
    return F.filter(spans, lambda span: _valid(kind, span["value"]))


def _labelled(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda span: F.struct(
        F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end")
    ))


def _with_candidates(documents: DataFrame) -> DataFrame:
    """``documents`` with ``_base``, the spans of the four kinds, and ``_codes``, the
    candidates that overlap none of them."""
    rows = documents.withColumn("_text", F.coalesce(F.col("text"), F.lit("")))
    for kind, pattern in PATTERNS.items():
        rows = _with_matches(rows, f"_{kind}", kind, pattern)
        rows = rows.withColumn(f"_{kind}", _labelled(kind, _valid_ones(kind, F.col(f"_{kind}"))))
    rows = _with_matches(rows, "_codes", CODE, _CODE_PATTERN).withColumn("_base", F.concat(*(f"_{kind}" for kind in PATTERNS)))
    apart = lambda code: ~F.exists("_base", lambda span: (span["start"] < code["end"]) & (code["start"] < span["end"]))
    return rows.withColumn("_codes", F.filter("_codes", apart)).drop("_text", *(f"_{kind}" for kind in PATTERNS))


def _announced(words: tuple[str, ...], before: Column) -> Column:
    return before.rlike(rf"(?i)\b(?:{'|'.join(words)})\W{{0,4}}\z")


def _votes(code: Column) -> dict[str, Column]:
    """Each labeler's vote: 1 for personal, -1 for not, 0 for neither."""
    value, before = F.replace(code["value"], F.lit(" "), F.lit("")), code["before"]
    mixed = value.rlike("[A-Za-z]")
    return {
        "shape": F.when(F.length(value) < 10, -1).when((mixed & (F.length(value) >= 20)) | (~mixed & (F.length(value) >= 12)), 1),
        "gazetteer": F.when(_announced(PERSONAL_WORDS, before), 1).when(_announced(PUBLIC_WORDS, before), -1),
        "context": F.when(before.rlike(r"[=:#]\s?[\"']?\z"), 1).when(before.rlike(r"(?:^|[\w.,;])\s?\z"), -1),
    }


def _features(code: Column) -> dict[str, Column]:
    def kind_of(character: Column) -> Column:
        return F.when(character.rlike(r"\p{L}"), "letter").when(character.rlike("[0-9]"), "digit").when(
            character.rlike("[\"']"), "quote").when(character.rlike(r"\s"), "space").when(character == "", "none").otherwise("sign")

    value = F.replace(code["value"], F.lit(" "), F.lit(""))
    letters = F.when(value.rlike("^[0-9]+$"), "no").when(~value.rlike("[0-9]"), "only").when(
        value.rlike("^[0-9a-f]+$"), "hex").otherwise("any")
    return {
        "letters": F.when(code["value"].contains(" "), F.concat(letters, F.lit(" grouped"))).otherwise(letters),
        "size": F.least(F.floor(F.length(value) / 4), F.lit(12)).cast("string"),
        "before": kind_of(F.right(F.rtrim(code["before"]), F.lit(1))),
        "after": kind_of(code["after"]),
    }


@dataclass(frozen=True)
class CodeClassifier:
    """Log odds that a code is personal: before looking, and for each feature's values."""

    start: float
    weights: dict[str, dict[str, float]]

    def accepts(self, code: Column) -> Column:
        total = F.lit(self.start)
        for name, value in _features(code).items():
            known = self.weights.get(name)
            if known:
                weight = F.create_map(*(F.lit(x) for pair in known.items() for x in pair))
                total = total + F.coalesce(F.try_element_at(weight, value), F.lit(0.0))
        return total > 0


def reliabilities(patterns: DataFrame) -> dict[str, dict[int, tuple[float, float]]]:
    """How often each labeler gives each vote to personal codes and to others, by
    expectation-maximisation over ``patterns``: a column per labeler and ``n``.

    Every round is one aggregation of the (at most 27) patterns of votes.
    """
    rates = {name: {1: (0.6, 0.1), 0: (0.3, 0.3), -1: (0.1, 0.6)} for name in LABELERS} | {"": {1: (0.5, 0.5)}}
    before = 0.0
    for _ in range(MOST_ROUNDS):
        likely = F.col("n") * personal_likelihood(rates)
        sums = patterns.agg(F.sum("n").alias("n"), F.sum(likely).alias("likely"), *(
            F.sum(F.when(F.col(name) == vote, x)).alias(f"{name} {vote} {side}")
            for name in LABELERS for vote in (1, 0, -1) for side, x in enumerate((likely, F.col("n") - likely))
        )).first().asDict()
        sides = (sums["likely"], sums["n"] - sums["likely"])
        if abs(sides[0] - before) < 1e-4 * sums["n"]:
            break
        before = sides[0]
        rates = {name: {vote: tuple(
            ((sums[f"{name} {vote} {side}"] or 0) + 1) / (sides[side] + 3) for side in (0, 1)
        ) for vote in (1, 0, -1)} for name in LABELERS}
        rates[""] = {1: tuple((side + 1) / (sums["n"] + 2) for side in sides)}
    return rates


def personal_likelihood(rates: dict[str, dict[int, tuple[float, float]]]) -> Column:
    """The probability that a code is personal, given the labelers' votes."""
    odds = F.lit(math.log(rates[""][1][0] / rates[""][1][1]))
    for name in LABELERS:
        vote = F.col(name)
        weight = {v: math.log(yes / no) for v, (yes, no) in rates[name].items()}
        odds = odds + F.when(vote == 1, weight[1]).when(vote == -1, weight[-1]).otherwise(weight[0])
    return 1 / (1 + F.exp(-odds))


def learn_codes(documents: DataFrame) -> CodeClassifier:
    """Train the classifier of codes on all texts of ``documents``."""
    checkpoint_dir(documents.sparkSession)
    # An inner explode would make Spark test the array first, and so search the texts twice.
    codes = _with_candidates(documents.select("text")).select(F.explode_outer("_codes").alias("code")).where("code is not null")
    votes = [F.coalesce(vote, F.lit(0)).alias(name) for name, vote in _votes(F.col("code")).items()]
    features = [value.alias(f"feature_{name}") for name, value in _features(F.col("code")).items()]
    counted = codes.select(*votes, *features).groupBy(*LABELERS, *(f"feature_{name}" for name in FEATURES)).agg(
        F.count(F.lit(1)).alias("n")
    ).coalesce(1).checkpoint()
    if counted.isEmpty():
        return CodeClassifier(-1.0, {})
    likely = counted.withColumn("likely", F.col("n") * personal_likelihood(
        reliabilities(counted.groupBy(*LABELERS).agg(F.sum("n").alias("n")))
    ))
    pairs = F.explode(F.array(*(
        F.struct(F.lit(name).alias("feature"), F.col(f"feature_{name}").alias("value")) for name in FEATURES
    )))
    weights: dict[str, dict[str, float]] = {}
    sums = likely.agg(F.sum("likely"), F.sum(F.col("n") - F.col("likely"))).first()
    for row in likely.select("n", "likely", pairs.alias("pair")).groupBy("pair").agg(
        F.sum("likely").alias("yes"), F.sum(F.col("n") - F.col("likely")).alias("no")
    ).collect():
        share = (row.yes + 1) / (sums[0] + 1), (row.no + 1) / (sums[1] + 1)
        weights.setdefault(row.pair.feature, {})[row.pair.value] = math.log(share[0] / share[1])
    return CodeClassifier(math.log((sums[0] + 1) / (sums[1] + 1)), weights)


def find_personal_data(documents: DataFrame, codes: CodeClassifier) -> DataFrame:
    """``documents`` with ``base_spans`` (the four kinds) and ``spans`` (all), arrays of
    ``kind, start, end`` by kind, then place.  They replace columns of these names."""
    found = _labelled(CODE, F.filter("_codes", codes.accepts))
    others = [F.col("row")[name].alias(name) for name in documents.columns if name not in ("base_spans", "spans")]
    return _with_candidates(documents.select(F.struct("*").alias("row"), "text")).select(
        *others, F.col("_base").alias("base_spans"), F.concat("_base", found).alias("spans")
    )


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; of spans that
    overlap, the first one names the kind."""
    ordered = F.array_sort(F.transform(spans, lambda span: F.struct(span["start"], span["end"], span["kind"])))

    def replace(state: Column, span: Column) -> Column:
        start, end = span["start"], span["end"]
        kept = F.substring(text, state["at"] + 1, F.greatest(F.lit(0), start - state["at"]))
        tag = F.when(start >= state["at"], F.concat(F.lit("<"), span["kind"], F.lit(">"))).otherwise("")
        return F.struct(F.greatest(state["at"], end).alias("at"), F.concat(state["out"], kept, tag).alias("out"))

    state = F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), replace, lambda state: F.concat(
        state["out"], F.substring(text, state["at"] + 1, F.length(text))
    ))
    return F.when(F.size(spans) > 0, state).otherwise(text)


def count_of(kind: str, spans: Column) -> Column:
    """The number of spans of one kind."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("bigint")
