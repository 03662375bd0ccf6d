"""Mixing documents so that the tokens of each domain reach their target.

A classifier learned from a table of labels gives every document a
probability for each domain, and a document's tokens count for the domains
in that proportion.  Projected gradient descent then fits one rate per
document, between zero and a limit, so that the expected tokens of the
domains match the targets.  Documents with the same probabilities get the
same rate, so Spark adds them up before the fit.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.frames import table
from feedyard.session import scratch_dir

LEARNED_FROM = 20_000   # most labelled documents that the classifier is fitted on
LEAST_SEEN = 8          # times that a marker is seen: once a labelled document for each form of the word
START = 4               # letters by which the forms of a word are counted together
LEAST_SURPRISE = 5.0    # standard deviations from chance that make a word a marker
MOST_MARKED = 4         # marker words of a domain that are told apart in a text; more say the same
STEPS = 32              # parts into which a probability is divided
ROUNDS = 60             # most steps of the fit
CLOSE = 1e-4            # difference from the targets, as a share of all tokens, that ends the fit
HOLD = 1e-3             # pull of every rate towards 1, which makes the fit unique

# Shares of the mixture by domain: sound prose, a little of poor form, nothing hostile.
TARGETS = {"sound": 0.97, "poor": 0.03, "hostile": 0.0}


def domain(quality: Column, toxic: Column) -> Column:
    """Domain of a labelled document; NULL without a label."""
    return F.when(toxic == 1, "hostile").when(quality == 1, "sound").when(quality == 0, "poor")


def tokens(text: Column) -> Column:
    """Tokens of a text for the targets: its words between blanks."""
    return F.size(F.filter(F.split(text, "[ \n]"), lambda w: w != "")).cast("long")


def vocabulary(text: Column) -> Column:
    """The distinct lower-case words of a text, letters only."""
    return F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+"))


def form(text: Column) -> dict[str, Column]:
    """Properties of a text's form in a few steps each; none depends on the text's length or language."""
    def share(part: Column, whole: Column, steps: int) -> Column:
        """Share of a part to the nearest step; the eighth and all above are one."""
        return F.least(F.round(steps * part / F.greatest(whole, F.lit(1))), F.lit(8)).cast("int")

    def letters(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    words = F.split(text, "[ \n]")
    repeated = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: (a == b) & (a != ""))
    return {"marks": share(letters(r"[^\p{L}\p{N}\s.,]+"), F.length(text), 40), "capitals": share(letters(r"\p{Lu}+"), F.length(text), 10),
            "repeats": share(F.size(F.filter(repeated, lambda r: r)), F.size(words), 20)}


def evidence(seen: dict[str, int], size: dict[str, int], domains: list[str]) -> list[float]:
    """Log of how much more often something was seen in each domain than chance gives; rare things say little."""
    n, total = sum(seen.values()), sum(size.values())
    return [math.log((seen.get(d, 0) + 0.5) / (n * size[d] / total + 0.5)) for d in domains]


def marker_counts(texts: DataFrame, markers: DataFrame, domains: int) -> DataFrame:
    """``texts`` (draw, text and others) with ``marked`` in place of the text: how many marker words of each domain it has.

    ``markers`` has for each beginning of a word its ``own`` domain, if all
    forms mark one, and the domains of single ``words``, which go first.  It is as small as the labelled documents it was learned from, so
    it is broadcast, and only the words found in it are shuffled.
    """
    words = texts.select("draw", F.explode(vocabulary(F.col("text"))).alias("word")).withColumn("start", F.left("word", F.lit(START)))
    marks = words.join(F.broadcast(markers), "start").select("draw", "word", F.coalesce(F.try_element_at("words", F.col("word")), "own").alias("domain"))
    # A set, as repeated rows share their ``draw``.
    found = marks.where("domain IS NOT NULL").groupBy("draw").agg(F.collect_set(F.struct("word", "domain")).alias("found"))

    def count(i: int) -> Column:
        return F.least(F.size(F.filter("found", lambda w: w["domain"] == i)), F.lit(MOST_MARKED))

    counts = found.select("draw", F.array(*map(count, range(domains))).alias("marked"))
    none = F.array(*[F.lit(0)] * domains).cast("array<int>")
    return texts.drop("text").join(counts, "draw", "left").withColumn("marked", F.coalesce("marked", none))


class DomainModel:
    """Naive Bayes over a text's form and the number of marker words it has of each domain.

    Single missing words say nothing, as short texts lack most of them; a
    text without any marker is judged by that and its form.
    """

    def __init__(self, domains: list[str], prior: dict[str, int], forms: dict, markers: DataFrame | None, marked: dict[tuple, dict[str, int]]):
        self.domains, self.markers = domains, markers
        self.prior = [math.log(prior[d] / sum(prior.values())) for d in domains]
        self.forms = {name: {x: evidence(n, prior, domains) for x, n in seen.items()} for name, seen in forms.items()}
        self.unmarked = evidence(marked.get((0,) * len(domains), {}), prior, domains)
        self.marked = []
        for i in range(len(domains)):
            seen: dict = defaultdict(lambda: defaultdict(int))
            for counts, labels in marked.items():
                for d, n in labels.items():
                    seen[counts[i]][d] += n if any(counts) else 0
            self.marked.append({x: evidence(n, prior, domains) for x, n in seen.items()})

    def features(self, texts: DataFrame) -> DataFrame:
        """``texts`` (draw, text and others) with what ``posterior`` needs in place of the text."""
        formed = texts.select("*", *(c.alias(name) for name, c in form(F.col("text")).items()))
        return marker_counts(formed, self.markers, len(self.domains)) if self.domains else formed.drop("text")

    def posterior(self) -> Column:
        """Probabilities of the domains in whole parts of 1 / STEPS, as array<int> that adds up to STEPS.

        Works on a table with the columns of ``features``.
        """
        if not self.domains:
            return F.array().cast("array<int>")

        def numbers(logs: list[float]) -> Column:
            return F.array(*map(F.lit, logs))

        none = numbers([0.0] * len(self.domains))
        def known(value: Column, seen: dict[int, list[float]]) -> Column:
            return reduce(lambda c, kv: c.when(value == kv[0], numbers(kv[1])), seen.items(), F).otherwise(none) if seen else none

        terms = [numbers(self.prior), *(known(F.col(name), seen) for name, seen in self.forms.items())]
        without = F.array_max("marked") == 0
        terms.append(F.when(without, numbers(self.unmarked)).otherwise(none))
        terms += [F.when(without, none).otherwise(known(F.get("marked", F.lit(i)), seen)) for i, seen in enumerate(self.marked)]
        return parts(reduce(lambda x, y: F.zip_with(x, y, lambda a, b: a + b), terms))


def parts(scores: Column) -> Column:
    """Log-scores as probabilities in whole parts of 1 / STEPS; the largest takes what rounding leaves."""
    top = F.array_max(scores)
    odds = F.transform(scores, lambda s: F.exp(s - top))
    total = F.aggregate(odds, F.lit(0.0), lambda a, x: a + x)
    whole = F.transform(odds, lambda o: F.floor(STEPS * o / total).cast("int"))
    left = STEPS - F.aggregate(whole, F.lit(0), lambda a, x: a + x)
    largest = F.array_position(scores, top) - 1
    return F.transform(whole, lambda n, i: n + F.when(i == largest, left).otherwise(0))


def learn(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id") -> DomainModel:
    """Fit the classifier on at most LEARNED_FROM labelled documents, picked by a hash of their id.

    ``labels`` has ``key`` and ``domain``.  The picked labels are broadcast,
    so the texts are not shuffled; only counts reach the driver.  Every word
    that is surprisingly frequent in a domain is a marker, and all of them
    stay in a table, so that no domain or language crowds out another.
    """
    picked = (labels.where(F.col("domain").isNotNull() & F.col(key).isNotNull()).select(F.col(key).alias("i"), "domain")
              .orderBy(F.xxhash64("i"), "i", "domain").limit(LEARNED_FROM))
    body = F.coalesce(F.col(text), F.lit(""))
    own = docs.select(F.col(key).alias("i"), body.alias("text")).join(F.broadcast(picked), "i")
    shapes = own.select("domain", *(c.alias(n) for n, c in form(F.col("text")).items()))
    names = shapes.columns[1:]
    prior: dict[str, int] = defaultdict(int)
    forms: dict = {name: defaultdict(dict) for name in names}
    for name, value, label, n in (shapes.select("domain", F.explode(F.array(*(F.struct(F.lit(n).alias("name"), F.col(n).alias("value")) for n in names))).alias("f"))
                                  .groupBy("f.name", "f.value", "domain").count().collect()):
        forms[name][value][label] = n
        prior[label] += n if name == names[0] else 0
    domains = sorted(prior)
    counts = (own.select("domain", F.explode(vocabulary(F.col("text"))).alias("word")).where("word != ''")
              .groupBy("word").agg(F.count("*").alias("n"), *(F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(domains))))
    if not domains:
        return DomainModel([], {}, {}, None, {})
    folder = scratch_dir(docs.sparkSession, "mixing")
    counts.write.parquet(f"{folder}/words")
    counts = docs.sparkSession.read.schema(counts.schema).parquet(f"{folder}/words")
    # A domain's words are as many as the vocabularies of its documents hold together, so long documents do not mislead.
    sums = counts.agg(*(F.sum(f"n{i}").alias(f"n{i}") for i in range(len(domains)))).first()
    vocabularies = {d: n or 0 for d, n in zip(domains, sums)}
    total = max(1, sum(vocabularies.values()))
    chance = [F.greatest(F.col("n") * n / total, F.lit(1e-9)) for n in vocabularies.values()]

    def surprising(seen: DataFrame, name: str) -> DataFrame:
        """The words or beginnings that are markers, with the number of their domain."""
        return (seen.where((F.col("n") >= LEAST_SEEN) & (F.array_max(surprise) >= LEAST_SURPRISE))
                .select(name, (F.array_position(surprise, F.array_max(surprise)) - 1).cast("int").alias("domain"), "n", *sums.asDict()))

    surprise = F.array(*((F.col(f"n{i}") - c) / F.sqrt(c) for i, c in enumerate(chance)))
    start = F.left("word", F.lit(START)).alias("start")
    single = surprising(counts, "word").groupBy(start).agg(F.map_from_entries(F.collect_list(F.struct("word", "domain"))).alias("words"))
    # The forms of a word add up; a beginning that other domains use as much marks nothing.
    starts = surprising(counts.groupBy(start).agg(*(F.sum(c).alias(c) for c in ("n", *sums.asDict()))), "start")
    starts = starts.where(2 * F.get(F.array(*sums.asDict()), F.col("domain")) >= F.col("n")).select("start", F.col("domain").alias("own"))
    markers = single.join(starts, "start", "full")
    markers.write.parquet(f"{folder}/markers")
    markers = docs.sparkSession.read.schema(markers.schema).parquet(f"{folder}/markers")
    marked: dict = defaultdict(dict)
    for r in marker_counts(own.select(F.xxhash64("i", "text").alias("draw"), "text", "domain"), markers, len(domains)).groupBy("marked", "domain").count().collect():
        marked[tuple(r["marked"])][r["domain"]] = r["count"]
    return DomainModel(domains, prior, forms, markers, marked)


def rate(posterior: Column, path: list[list[float]], limit: float) -> Column:
    """Rate of documents with these probabilities after the given steps of the fit, between 0 and ``limit``."""
    if not path:
        return F.lit(1.0)
    steps = F.array(*(F.array(*map(F.lit, step)) for step in path))

    def move(now: Column, step: Column) -> Column:
        pull = F.aggregate(F.zip_with(posterior, step, lambda p, g: p * g / STEPS), F.lit(0.0), lambda a, x: a + x)
        return F.least(F.greatest(now - pull - HOLD * (now - 1), F.lit(0.0)), F.lit(limit))

    return F.aggregate(steps, F.lit(1.0), move)


def fit(scored: DataFrame, domains: list[str], targets: dict[str, float], limit: float, whole_domain: str | None) -> list[list[float]]:
    """Steps of projected gradient descent for the rates of ``scored`` (posterior, tokens).

    ``targets`` are shares.  The mixture is as large as the scarcest domain
    allows within ``limit``, or as ``whole_domain`` allows; then scarcer
    domains give what they have.  Each step is an aggregation in Spark that
    returns one sum per domain.
    """
    cells = scored.groupBy("posterior").agg(F.sum("tokens").alias("tokens"))
    folder = f"{scratch_dir(scored.sparkSession, 'mixing')}/cells"
    cells.write.parquet(folder)
    cells = scored.sparkSession.read.schema(cells.schema).parquet(folder)

    def totals(weight: Column) -> list[float]:
        sums = [F.sum(F.col("tokens") * F.get("posterior", F.lit(i)) / STEPS * weight) for i in range(len(domains))]
        return [float(x or 0) for x in cells.agg(*sums).first()] if sums else []

    there = totals(F.lit(1.0))
    whole = sum(there)
    wanted = [max(0.0, targets.get(d, 0.0)) for d in domains]
    sizes = [limit * n * sum(wanted) / w for d, n, w in zip(domains, there, wanted)
             if w > 0 and n > 0 and whole_domain in (None, d)]
    if not sizes or not whole:
        return []
    aim = [min(min(sizes) * w / sum(wanted), limit * n) for n, w in zip(there, wanted)]
    path: list[list[float]] = []
    while len(path) < ROUNDS:
        now = totals(rate(F.col("posterior"), path, limit))
        if max(abs(a - b) for a, b in zip(now, aim)) <= CLOSE * whole:
            break
        # Each domain's error is taken relative to its size, so that small ones move as fast.
        path.append([(a - b) / max(n, 1.0) for a, b, n in zip(now, aim, there)])
    return path


def mixing_rates(docs: DataFrame, labels: DataFrame, targets: dict[str, float], limit: float = 1.0, text: str = "text",
                 key: str = "doc_id", whole_domain: str | None = None) -> DataFrame:
    """One row per document: doc_id, tokens, posterior, rate and copies.

    ``rate`` is the expected number of times the document is used and
    ``copies`` a whole number with that mean, drawn from a hash of id and
    text.  With ``limit`` 1 no document is repeated.  Documents of
    ``whole_domain`` are all used, even if a scarcer domain then misses its share.  A NULL text is empty.
    Without labels or reachable targets every rate is 1.
    """
    model = learn(docs, labels, text, key)
    body = F.coalesce(F.col(text), F.lit(""))
    # Written once, so that each property of a text is computed once.
    seen = model.features(docs.select(F.col(key).alias("doc_id"), F.xxhash64(F.col(key), body).alias("draw"), tokens(body).alias("tokens"),
                                      body.alias("text")))
    folder = scratch_dir(docs.sparkSession, "mixing")
    seen.write.parquet(f"{folder}/seen")
    scored = (docs.sparkSession.read.schema(seen.schema).parquet(f"{folder}/seen")
              .select("doc_id", "draw", "tokens", model.posterior().alias("posterior")))
    scored.write.parquet(f"{folder}/scored")
    scored = docs.sparkSession.read.schema(scored.schema).parquet(f"{folder}/scored")
    path = fit(scored, model.domains, targets, limit, whole_domain)
    chance = F.pmod("draw", F.lit(1 << 20)) / float(1 << 20)
    names = F.array(*map(F.lit, model.domains)) if model.domains else F.array().cast("array<string>")
    return (scored.withColumn("rate", rate(F.col("posterior"), path, limit))
            .select("doc_id", "draw", "tokens", F.map_from_arrays(names, F.transform("posterior", lambda n: n / STEPS)).alias("posterior"),
                    "rate", F.floor(F.col("rate") + chance).cast("int").alias("copies")))


def mixed(docs: DataFrame, labels: DataFrame, targets: dict[str, float], limit: float = 1.0, text: str = "text",
          key: str = "doc_id", whole_domain: str | None = None) -> DataFrame:
    """``docs`` as often as their rates say, all columns as they were."""
    rates = mixing_rates(docs, labels, targets, limit, text, key, whole_domain).select("draw", "copies").where("copies != 1").distinct()
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    packed = docs.select(F.xxhash64(F.col(key), F.coalesce(F.col(text), F.lit(""))).alias("draw"), row.alias("row"))
    return (packed.join(rates, "draw", "left").withColumn("copies", F.coalesce("copies", F.lit(1)))
            .where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))


def domain_labels(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id and domain of the labelled documents."""
    return table(spark, folder, "labels").select("doc_id", domain(F.col("quality"), F.col("toxic")).alias("domain"))


def document_mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rate at which each document enters a mixture of sound prose."""
    return mixing_rates(table(spark, folder, "documents"), domain_labels(spark, folder), TARGETS, whole_domain="sound").drop("draw")
