"""Sampling rates that bring a corpus to a target mix, with built-in functions only.

A document need not belong to one domain. A classifier gives it a posterior over all of them, so a
rate given to one document moves the expected token total of every domain. Projected gradient
descent on the squared gaps to the targets finds non-negative rates that meet them all together.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    map_from_arrays,
    posexplode_outer,
    regexp_extract_all,
    sqrt,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from idlewatch.llm.columns import draw, index_array, softmax, total
from idlewatch.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    sample_labelled_texts,
    join_results,
)
from idlewatch.operators.joins import lookup_join
from idlewatch.session import release, stage, store_with_metrics

UNLABELLED = "unlabelled"

_N_BUCKETS = 1 << 16
_SMOOTHING = 0.1
# Posteriors and starting rates are rounded, so that like documents merge into cells for the fit.
_DIGITS = 4


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes over hashed words. ``weights`` has at most one row per hash bucket."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    weights: DataFrame


@dataclass(frozen=True)
class MixTargets:
    """The mix to reach. Weights are relative, and a name that a mapping lacks has weight 0.

    Without a mapping, the weight of a source or domain is its token count to the power
    ``flattening``: 1 leaves the mix as it is and 0 makes all equal. ``size`` is the wanted number
    of tokens over the present one, and no document is repeated more than ``max_rate`` times.
    """

    sources: Mapping[str, float] | None = None
    domains: Mapping[str, float] | None = None
    flattening: float = 0.5
    size: float = 1.0
    max_rate: float = 4.0

    def __post_init__(self) -> None:
        weights = [*(self.sources or {}).values(), *(self.domains or {}).values()]
        if min(self.size, self.max_rate, *weights) < 0:
            raise ValueError("weights, size and max_rate must not be negative")


@dataclass(frozen=True)
class Mix:
    """The fitted ``rates``, and the wanted and expected token totals by domain."""

    rates: DataFrame
    wanted: Mapping[str, float]
    expected: Mapping[str, float]


def fit_domain_classifier(
    docs: DataFrame, labels: DataFrame, sample_size: int = 5_000
) -> DomainClassifier:
    """Count words in at most ``sample_size`` whole documents that ``labels`` give a ``domain``.

    Null labels are left out. With no labels at all, the only domain is ``unlabelled``.
    """
    known = labels.select("doc_id", col("domain").cast("string")).dropna()
    counts = stage(
        _explode_token_buckets(
            sample_labelled_texts(docs, known, sample_size), "domain"
        )
        .groupBy("domain", "bucket")
        .agg(count("bucket").alias("n"), count_if("is_first").alias("n_docs"))
    )
    sizes = sorted(counts.groupBy("domain").sum("n", "n_docs").collect()) or [
        (UNLABELLED, 0, 1)
    ]
    # Each domain is smoothed towards the pooled counts, so a small one gains nothing by its size.
    pooled = F.sum("n") / max(sum(n_tokens for _, n_tokens, _ in sizes), 1)
    weights = []
    for k, (domain, n_tokens, _) in enumerate(sizes):
        own = F.sum(when(col("domain") == domain, col("n")).otherwise(0)) / max(
            n_tokens, 1
        )
        weights.append(
            log((1 - _SMOOTHING) * own + _SMOOTHING * pooled).alias(f"weight_{k}")
        )
    return DomainClassifier(
        domains=tuple(domain for domain, _, _ in sizes),
        log_priors=tuple(math.log(n_docs) for _, _, n_docs in sizes),
        weights=counts.filter(isnotnull("bucket")).groupBy("bucket").agg(*weights),
    )


def predict_domains(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """One row per document and ``source``, with ``n_rows``, ``n_tokens`` and the ``posteriors``.

    Tokens are runs of anything but white space. The words of a text are far from independent, so
    their evidence counts by the square root of their number. A null or empty text gets the prior.
    """
    n_rows = count_if("is_first")
    n_words = count("bucket")
    damping = sqrt(n_rows * greatest(n_words, lit(1)).cast("double"))
    scores = [
        log_prior + zeroifnull(F.sum(f"weight_{k}")) / damping
        for k, log_prior in enumerate(classifier.log_priors)
    ]
    posteriors = transform(
        softmax(col("scores")), lambda chance: F.round(chance, _DIGITS)
    )
    return (
        _explode_token_buckets(
            select_keyed_texts(docs, "source"), *DOCUMENT_KEY, "source"
        )
        .join(broadcast(classifier.weights), "bucket", "left")
        .groupBy(*DOCUMENT_KEY, "source")
        .agg(
            n_rows.alias("n_rows"),
            (n_words / n_rows).cast("bigint").alias("n_tokens"),
            array(*scores).alias("scores"),
        )
        .withColumn("posteriors", posteriors)
        .drop("scores")
    )


def fit_mix(
    memberships: DataFrame,
    domains: Sequence[str],
    targets: MixTargets = MixTargets(),
    tolerance: float = 1e-3,
    max_steps: int = 100,
    seed: int = 0,
) -> Mix:
    """Add a ``rate`` and a drawn ``n_copies`` to the rows that ``predict_domains`` gives.

    The descent starts from the rates that give each source its weight, and changes them in
    proportion until every domain is within ``tolerance`` of its target. Targets that no rates can
    meet get the least-squares answer, and ``Mix.expected`` shows the gap. ``n_copies`` is the rate
    rounded up or down by a hash of the document, so retries and reruns draw alike.

    A null source is one more source. Documents without tokens get rate 0. Repeated rows all count
    and share their rate, as do any documents of one source with equal posteriors. An empty table
    gives empty rates.
    """
    rows = _with_initial_rates(stage(memberships), targets)
    cells = stage(rows.groupBy("start", "posteriors").agg(_total_tokens()))
    present, masses = _domain_totals(cells, len(domains), lit(1.0), col("start"))
    if targets.domains is None:
        weights = [tokens**targets.flattening if tokens else 0.0 for tokens in present]
    else:
        if unknown := targets.domains.keys() - set(domains):
            raise ValueError(f"the classifier knows no domain {sorted(unknown)}")
        weights = [targets.domains.get(domain, 0.0) for domain in domains]
    wanted = [
        targets.size * sum(present) * weight / (sum(weights) or 1) for weight in weights
    ]
    steps, expected = _run_gradient_descent(
        cells, wanted, masses, targets.max_rate, tolerance, max_steps
    )
    release(cells)

    rated = rows.withColumn(
        "rate", F.round(_apply_gradient_steps(steps, targets.max_rate), 6)
    ).drop("start")
    n_copies = floor(col("rate") + draw(*DOCUMENT_KEY, lit(seed))).cast("int")
    rates = rated.withColumn("n_copies", n_copies)
    return Mix(rates, dict(zip(domains, wanted)), dict(zip(domains, expected)))


def resample(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Every row of ``docs`` as often as its ``n_copies`` says, numbered by ``copy_no`` from 0.

    All columns pass through, except that ``copy_no`` replaces a column of that name.
    """
    drawn = rates.filter(col("n_copies") > 0).select(
        *DOCUMENT_KEY, "source", "n_copies"
    )
    joined = join_results(docs.drop("copy_no"), drawn, also_on=["source"])
    return joined.select(
        "document.*", explode(index_array(col("n_copies"))).alias("copy_no")
    )


def _explode_token_buckets(texts: DataFrame, *kept: str) -> DataFrame:
    """A row with the hash ``bucket`` of each token, or one with null for a text without any."""
    words = regexp_extract_all("text", lit(r"\S+"), 0)
    buckets = transform(words, lambda word: F.hash(word).bitwiseAND(_N_BUCKETS - 1))
    return (
        texts.select(*kept, buckets.alias("buckets"))
        .select(*kept, posexplode_outer("buckets").alias("place", "bucket"))
        .select(*kept, "bucket", (zeroifnull("place") == 0).alias("is_first"))
    )


def _total_tokens() -> Column:
    return F.sum(col("n_rows") * col("n_tokens")).alias("tokens")


def _with_initial_rates(rows: DataFrame, targets: MixTargets) -> DataFrame:
    """Add ``start``, the rate at which the document's source would get its weight."""
    tokens = col("tokens")
    if targets.sources is None:
        weight = F.pow(tokens, targets.flattening)
    else:
        names = list(targets.sources)
        values = list(map(float, targets.sources.values()))
        listed = map_from_arrays(lit(names).cast("array<string>"), lit(values))
        weight = coalesce(
            try_element_at(listed, col("source").cast("string")), lit(0.0)
        )
    sources = rows.groupBy("source").agg(_total_tokens()).filter(tokens > 0)
    sources, (n_tokens, whole) = store_with_metrics(
        stage, sources.withColumn("weight", weight), F.sum(tokens), F.sum("weight")
    )
    share = col("weight") * (targets.size * n_tokens / whole if whole else 0.0)
    rate = exp(F.round(log(share / tokens), _DIGITS))
    start = least(coalesce(rate, lit(0.0)), lit(float(targets.max_rate)))
    starts = sources.select("source", start.alias("start"))
    joined = lookup_join(rows, starts, ["source"], nulls_match=True)
    return joined.withColumn(
        "start", when(col("n_tokens") > 0, col("start")).otherwise(0.0)
    )


def _apply_gradient_steps(steps: Sequence[Sequence[float]], max_rate: float) -> Column:
    """A row's rate after the given gradient steps, each projected onto [0, ``max_rate``].

    A step is one number per domain, so replaying the steps costs less than storing the rates.
    """

    def take(rate: Column, step: Column) -> Column:
        slope = total(col("posteriors")[k] * step[k] for k in range(len(steps[0])))
        moved = rate - col("start") * slope
        return least(greatest(moved, lit(0.0)), lit(float(max_rate)))

    if not steps:
        return col("start")
    return aggregate(array(*[lit(list(step)) for step in steps]), col("start"), take)


def _domain_totals(
    cells: DataFrame, n_domains: int, *rates: Column
) -> list[list[float]]:
    """The expected tokens per domain under each of the given rates, in one pass."""
    weighed = cells.select("posteriors", array(*rates).alias("rates"), "tokens")

    def expected(place: int) -> Column:
        tokens = col("tokens") * col("rates")[place]
        sums = [F.sum(tokens * col("posteriors")[k]) for k in range(n_domains)]
        return array(*map(zeroifnull, sums))

    return list(weighed.agg(*map(expected, range(len(rates)))).first())


def _run_gradient_descent(
    cells: DataFrame,
    wanted: Sequence[float],
    masses: Sequence[float],
    max_rate: float,
    tolerance: float,
    max_steps: int,
) -> tuple[list[list[float]], list[float]]:
    """Minimise the sum of (expected - wanted)^2 / mass; give the steps and the expected totals.

    With gaps scaled by each domain's starting mass, a step of length 1 never overshoots. Longer
    steps follow the Barzilai-Borwein rule, and one that does not lower the loss is taken back.
    """
    scales = [1 / mass if mass else 0.0 for mass in masses]
    slacks = [tolerance * (goal or mass) for goal, mass in zip(wanted, masses)]

    def inner(left: Sequence[float], right: Sequence[float]) -> float:
        return sum(a * b * scale for a, b, scale in zip(left, right, scales))

    def minus(left: Sequence[float], right: Sequence[float]) -> list[float]:
        return [a - b for a, b in zip(left, right)]

    steps, length, expected = [], 1.0, list(masses)
    for _ in range(max_steps):
        gaps = minus(expected, wanted)
        if all(abs(gap) <= slack for gap, slack in zip(gaps, slacks)):
            break
        step = [length * gap * scale for gap, scale in zip(gaps, scales)]
        (reached,) = _domain_totals(
            cells, len(wanted), _apply_gradient_steps([*steps, step], max_rate)
        )
        left, moved = minus(reached, wanted), minus(expected, reached)
        if inner(left, left) < inner(gaps, gaps) * (1 - tolerance**2):
            steps, expected = [*steps, step], reached
            length = max(1.0, length * inner(gaps, moved) / inner(moved, moved))
        elif length > 1:
            length = max(1.0, length / 4)
        else:
            break
    return steps, expected
