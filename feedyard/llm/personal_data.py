"""Personal data in texts: fixed patterns plus spans learned from weak labels.

E-mail and IP addresses, card and phone numbers are found by pattern and
check.  Other tokens that could be private, such as passwords and access
keys, are judged by labelers that may abstain: one knows shapes, one field
names, one the word in front, one the mix of characters.  Expectation
maximisation estimates how far each labeler can be trusted, and its
probabilities train a classifier over the token's form, which decides.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.frames import table

# Each pattern matches what its comment says, leftmost first; possessive
# repeats and the conditions in front keep the search linear on long runs.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+){3}
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    # [0-9]([ -]?[0-9])+ with 12 to 19 digits
    "card": r"[0-9](?<![0-9][0-9])(?<![0-9][ -][0-9])(?:[ -]?+[0-9]){11,18}+(?![ -]?[0-9])",
    # \+[0-9][ ().0-9-]+[0-9]
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# What a text must contain for a pattern to be tried.
NEEDS = {"email": "@", "phone": "+"}
KINDS = (*PATTERNS, "secret")

BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
SECRET_FIELDS = "password|passwd|pwd|secret|token|apikey|api_key|access_key|credential"
CUES = "password|passwd|secret|token|key|login|credentials|contraseña|passwort|kennwort|motdepasse"
# What stands before a value that is given to a secret field.
ASSIGNED = rf"(?:^|[^\p{{L}}])(?:{SECRET_FIELDS}|contraseña|passwort|kennwort|motdepasse)[\"']?\s*[:=]\s+$"
# A word with a digit or an equals sign, but not a lone one; and any word that is given to a secret field.
TOKEN = (r"(?<!\S)(?!=(?!\S))(?:[^\s0-9=]*+[0-9=]\S*+"
         rf"|(?<=[:=]\s{{1,2}})(?<=(?i:{CUES})[\"']?\s{{0,2}}[:=]\s{{1,2}})\S++"
         rf"|(?=[^\s:]++:\S)(?i:[^\s:]*(?:{SECRET_FIELDS})[\"']?:\S++))")
LABELERS = ("shape", "field", "cue", "mix")
FORMS = ("length", "digits", "upper", "lower", "equals")
BLOCK = 256  # matches placed together
CONTEXT = 40  # characters before a match that labelers see
SPAN = "array<struct<start:int,end:int,value:string,before:string>>"


def spans(text: Column, pattern: str) -> Column:
    """Matches of ``pattern``: start and end in code points, the match and up to CONTEXT characters before it.

    Places are running sums of the lengths of matches and of the gaps
    between them, first within blocks of matches and then over blocks, so
    that a text with a million matches stays affordable.
    """
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    pairs = F.arrays_zip(gaps.alias("gap"), found.alias("found"))
    last = F.greatest(F.lit(0), F.floor((F.size(found) - 1) / BLOCK).cast("int"))

    def ending(value: Column) -> Column:
        return F.right(value, F.lit(CONTEXT))

    def tail(b: Column) -> Column:
        """The text before a block; as no match is empty, so many matches hold enough of it."""
        near = F.slice(pairs, b * BLOCK + 1 - CONTEXT, F.lit(CONTEXT))
        return F.when(b > 0, F.array_join(F.transform(near, lambda p: F.concat(ending(p["gap"]), ending(p["found"]))), "")).otherwise("")

    blocks = F.transform(F.sequence(F.lit(0), last), lambda b: F.struct(tail(b).alias("tail"), F.slice(
        pairs, b * BLOCK + 1, F.least(F.lit(BLOCK), F.size(found) - b * BLOCK)).alias("pairs")))

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["found"])
        before = ending(F.concat(done["tail"], ending(pair["gap"])))
        span = F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("value"),
                        before.alias("before"))
        return F.struct(end.alias("at"), ending(F.concat(before, pair["found"])).alias("tail"), F.concat(done["out"], F.array(span)).alias("out"))

    def place(block: Column) -> Column:
        return F.aggregate(block["pairs"], F.struct(F.lit(0).alias("at"), block["tail"].alias("tail"), F.array().cast(SPAN).alias("out")), add)

    def shift(done: Column, block: Column) -> Column:
        moved = F.transform(block["out"], lambda s: F.struct(
            (s["start"] + done["at"]).alias("start"), (s["end"] + done["at"]).alias("end"), s["value"].alias("value"), s["before"].alias("before")))
        return F.struct((done["at"] + block["at"]).alias("at"), F.concat(done["out"], F.array(moved)).alias("out"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("out"))
    return F.aggregate(F.transform(blocks, place), none, shift, lambda done: F.flatten(done["out"]))


def valid(kind: str, value: Column) -> Column:
    """Whether a match of ``kind`` passes that kind's check."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def kind_spans(text: Column, kind: str) -> Column:
    """Spans of one fixed kind as array<struct<start, kind, end>>."""
    number = F.lit(KINDS.index(kind))
    possible = F.contains(text, F.lit(NEEDS[kind])) if kind in NEEDS else text.rlike("[0-9]")
    matches = F.filter(spans(text, PATTERNS[kind]), lambda s: valid(kind, s["value"]))
    rows = F.transform(matches, lambda s: F.struct(s["start"].alias("start"), number.alias("kind"), s["end"].alias("end")))
    return F.when(possible, rows).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int>>"))


def base_spans(text: Column) -> Column:
    """Spans of the four fixed kinds, in order of start and kind."""
    return F.array_sort(F.concat(*(kind_spans(text, kind) for kind in PATTERNS)))


def candidates(text: Column) -> Column:
    """Words that hold a digit or an equals sign or are given to a secret field, without punctuation around them."""
    def trim(s: Column) -> Column:
        value = F.regexp_replace(s["value"], r"^[(\"'\[]++", "")
        return F.struct((s["end"] - F.length(value)).alias("start"),
                        F.regexp_replace(value, r"[.,;:!?)\"'\]]++$", "").alias("value"), s["before"].alias("before"))

    trimmed = F.transform(spans(text, TOKEN), trim)
    return F.when(text.rlike("[0-9=:]"), trimmed).otherwise(F.array().cast("array<struct<start:int,value:string,before:string>>"))


def votes(value: Column, before: Column) -> dict[str, Column]:
    """Each labeler's vote on a candidate: 1 private, 0 not, -1 no opinion."""
    size = F.length(value)
    kinds_of_letters = sum((value.rlike(p).cast("int") for p in ("[0-9]", "[A-Z]", "[a-z]")), F.lit(0))
    return {
        "shape": F.when(value.rlike(r"(?:AKIA|ASIA)[0-9A-Z]{16}$|gh[pousr]_[0-9A-Za-z]{36}|^eyJ[\w-]+\.[\w-]+\.|[0-9a-f]{32}"), 1)
                  .when(value.rlike(r"^[^A-Za-z]*$|^[A-Za-z]*[0-9]{1,4}$"), 0).otherwise(-1),
        "field": F.when(F.lower(value).rlike(rf"(?:{SECRET_FIELDS})[\"']?[=:].") | F.lower(before).rlike(ASSIGNED), 1)
                  .when(~F.contains(value, F.lit("=")) & (size < 12), 0).otherwise(-1),
        "cue": F.when(F.lower(before).rlike(rf"(?:^|\W)(?:{CUES})\s*[:=]?\s+$"), 1).otherwise(-1),
        "mix": F.when((size >= 16) & (kinds_of_letters >= 2), 1).when((size < 8) | (kinds_of_letters < 2), 0).otherwise(-1),
    }


def form(value: Column) -> dict[str, Column]:
    """What the classifier sees of a candidate: a few small numbers."""
    size = F.greatest(F.length(value), F.lit(1))

    def share(letters: str) -> Column:
        return F.ceil(3 * F.length(F.regexp_replace(value, f"[^{letters}]", "")) / size).cast("int")

    return {"length": F.least(F.floor(F.log2(size)), F.lit(6)).cast("int"), "digits": share("0-9"), "upper": share("A-Z"),
            "lower": share("a-z"), "equals": F.contains(value, F.lit("=")).cast("int")}


def agreement(cells: list[tuple[tuple, tuple, int]], rounds: int = 30) -> dict[tuple, float]:
    """Probability of being private for each pattern of votes, by expectation maximisation.

    ``cells`` are (votes, form, count).  Starts from the majority of votes
    and estimates how often each labeler gives each vote for either class.
    """
    patterns: dict[tuple, int] = defaultdict(int)
    for vote, _, n in cells:
        patterns[vote] += n
    private = {v: (1 + v.count(1)) / (2 + v.count(1) + v.count(0)) for v in patterns}
    for _ in range(rounds):
        total = [sum(n * (p if c else 1 - p) for (v, n), p in zip(patterns.items(), private.values())) for c in (0, 1)]
        given = [[{x: (0.1 + sum(n * (private[v] if c else 1 - private[v]) for v, n in patterns.items() if v[j] == x))
                   / (0.3 + total[c]) for x in (-1, 0, 1)} for c in (0, 1)] for j in range(len(LABELERS))]
        for v in patterns:
            odds = [math.log(1 + total[c]) + sum(math.log(given[j][c][x]) for j, x in enumerate(v)) for c in (0, 1)]
            private[v] = 1 / (1 + math.exp(min(700, odds[0] - odds[1])))
    return private


def classifier(cells: list[tuple[tuple, tuple, int]]) -> tuple[float, list[dict[int, float]]]:
    """Log-odds of being private: a constant and one term per property of a candidate's form.

    Naive Bayes with the probabilities of ``agreement`` as soft labels.
    """
    private = agreement(cells)
    total = [1.0, 1.0]
    seen = [defaultdict(lambda: [0.5, 0.5]) for _ in FORMS]
    for vote, shape, n in cells:
        for c, p in enumerate((1 - private[vote], private[vote])):
            total[c] += n * p
            for j, x in enumerate(shape):
                seen[j][x][c] += n * p
    terms = [{x: math.log(b / total[1]) - math.log(a / total[0]) for x, (a, b) in s.items()} for s in seen]
    return math.log(total[1] / total[0]), terms


def train(docs: DataFrame, text: str = "text") -> tuple[float, list[dict[int, float]]]:
    """Learn the classifier from all candidates of ``docs``.

    Spark counts the candidates by votes and form.  There are at most
    3^4 x 7 x 4^3 x 2 such cells whatever the input's size, and only they
    reach the driver.
    """
    found = docs.select(F.explode(candidates(F.coalesce(text, F.lit("")))).alias("c")).select("c.value", "c.before")
    marked = found.select(*(v.alias(k) for k, v in votes(F.col("value"), F.col("before")).items()),
                          *(v.alias(k) for k, v in form(F.col("value")).items()))
    counts = marked.groupBy(*LABELERS, *FORMS).count().collect()
    cut = len(LABELERS)
    return classifier([(tuple(r[:cut]), tuple(r[cut:-1]), r["count"]) for r in counts])


def learned_spans(text: Column, base: Column, model: tuple[float, list[dict[int, float]]]) -> Column:
    """Candidates that no base span touches and that are given to a secret field, or that the classifier finds private and some labeler supports."""
    constant, terms = model

    def private(c: Column) -> Column:
        value, score = c["value"], F.lit(constant)
        for known, x in zip(terms, form(value).values()):
            if known:
                score += F.coalesce(reduce(lambda w, kv: w.when(x == kv[0], F.lit(kv[1])), known.items(), F), F.lit(0.0))
        support = reduce(Column.__or__, (v == 1 for v in votes(value, c["before"]).values()))
        return (score > 0) & support | F.lower(c["before"]).rlike(ASSIGNED)

    free = F.filter(F.filter(candidates(text), private), lambda c: ~F.exists(
        base, lambda b: (b["start"] < c["start"] + F.length(c["value"])) & (b["end"] > c["start"])))
    return F.transform(free, lambda c: F.struct(
        c["start"].alias("start"), F.lit(len(PATTERNS)).alias("kind"), (c["start"] + F.length(c["value"])).alias("end")))


def printed(found: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: doc_id, ``base`` and ``learned`` spans, each with start, kind number and end.

    Positions count code points and ends are exclusive; kinds are numbered
    as in KINDS.  A NULL text counts as empty and has no spans.  Repeated
    rows are reported each; other columns of ``docs`` are left out.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(F.col(key).alias("doc_id"), body.alias("text"), base_spans(body).alias("base"))
    return found.select("doc_id", "base", learned_spans(F.col("text"), F.col("base"), train(docs, text)).alias("learned"))


def personal_data_report(found: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the base spans, and all spans as text."""
    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, PATTERNS), F.sha2(printed(F.col("base")), 256).alias("base_sha256"),
                        printed(F.array_sort(F.concat("base", "learned"))).alias("spans"),
                        F.size("learned").cast("long").alias("n_secret"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data_report(find_personal_data(table(spark, folder, "documents")))
