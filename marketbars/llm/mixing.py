"""Mixing domains to target weights when documents belong to several domains in part."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from marketbars.llm.training import hashed_below

log = logging.getLogger(__name__)

#: Bytes of text that are given to domains together.
WINDOW = 256
PAIRS = 1 << 16


@dataclass(frozen=True)
class DomainModel:
    """Log chances of byte pairs in each domain, ``(PAIRS, domains)``."""

    domains: tuple[str, ...]
    logs: np.ndarray

    def shares(self, text: bytes) -> np.ndarray:
        """Expected share of each domain in a text: the mean chance over its windows; even shares if it has no byte pair."""
        codes = np.frombuffer(text, np.uint8).astype(np.int32)
        if len(codes) < 2:
            return np.full(len(self.domains), 1 / len(self.domains))
        pairs = codes[:-1] * 256 + codes[1:]
        total = np.zeros(len(self.domains))
        for at in range(0, len(pairs), WINDOW * 4096):
            part = pairs[at : at + WINDOW * 4096]
            starts = np.arange(0, len(part), WINDOW)
            fit = np.add.reduceat(self.logs[part], starts, axis=0)
            chance = np.exp(fit - fit.max(1, keepdims=True))
            total += np.diff(np.append(starts, len(part))) @ (chance / chance.sum(1, keepdims=True))
        return total / total.sum()


def fit_domains(docs: DataFrame, labelled: DataFrame, max_rows: int = 4000, id_col: str = "doc_id", text_col: str = "text") -> DomainModel:
    """Learn domains from at most about ``max_rows`` documents of ``labelled`` ``(id_col, domain)``.

    The rows are chosen by a hash of their id; null ids and domains are left
    out. Tasks count byte pairs; the driver receives one count for each pair
    and domain. Without any labelled text there is one domain, with no name.
    """
    known = labelled.where(F.col(id_col).isNotNull() & F.col("domain").isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.min("domain").cast("string").alias("domain"))
    share = min(1.0, max_rows / max(known.count(), 1))
    known = known.where(hashed_below(F.col("id"), share))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for domain, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                codes = np.frombuffer(text, np.uint8).astype(np.int32)
                counts.setdefault(domain, np.zeros(PAIRS, np.int64))
                counts[domain] += np.bincount(codes[:-1] * 256 + codes[1:], minlength=PAIRS)
        for domain, found in counts.items():
            seen = np.flatnonzero(found)
            columns = [pa.array([domain] * len(seen), pa.string()), pa.array(seen), pa.array(found[seen])]
            yield pa.RecordBatch.from_arrays(columns, ["domain", "pair", "n"])

    found = texts.join(F.broadcast(known), "id").select("domain", "text").mapInArrow(run, "domain string, pair long, n long")
    table = found.groupBy("domain", "pair").agg(F.sum("n").alias("n")).toPandas()
    domains = tuple(sorted(set(table["domain"]))) or ("",)
    counts = np.full((PAIRS, len(domains)), 0.5)
    np.add.at(counts, (table["pair"], table["domain"].map(domains.index)), table["n"])
    return DomainModel(domains, np.log(counts / counts.sum(0)).astype(np.float32))


def membership(text: Column, model: DomainModel) -> Column:
    """``(tokens, shares)`` of a text: its number of words and the share of each domain of ``model``, in its order."""

    @F.pandas_udf("tokens long, shares array<double>")
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"tokens": [len(t.split()) for t in texts], "shares": [model.shares(t) for t in texts]})

    return measure(F.coalesce(text.cast("binary"), F.lit(b"")))


@dataclass(frozen=True)
class Mixture:
    """Steps of the fit: the rate of a document follows from its shares alone."""

    steps: tuple[tuple[float, ...], ...]
    least_rate: float

    def rate(self, shares: Column) -> Column:
        """Times a document is used. Each step moves along the gradient and back to the allowed rates."""

        def step(rate: Column, gradient: Column) -> Column:
            move = F.aggregate(F.zip_with(shares, gradient, lambda s, g: s * g), F.lit(0.0), lambda a, x: a + x)
            return F.greatest(rate - move, F.lit(self.least_rate))

        steps = F.array(*(F.array(*map(F.lit, s)) for s in self.steps)).cast("array<array<double>>")
        return F.aggregate(steps, F.lit(1.0), step)


def fit_mixture(
    measured: DataFrame, domains: tuple[str, ...], targets: dict[str, float], keep_all: bool = False, tolerance: float = 0.001, most_steps: int = 30
) -> Mixture:
    """Rates whose expected tokens in each domain match the target weights, by projected-gradient least squares.

    ``measured`` has ``tokens`` and ``shares``. Least squares weighs the miss
    of a domain by its tokens, and a step is a sum over all documents; the
    driver holds one number for each domain. Rates are never negative, and at
    least one with ``keep_all``: then the total grows until every domain can
    reach its weight by repeats. Domains without tokens or a target take part
    with weight zero, and the other weights are scaled to one.
    """
    count = len(domains)
    least = 1.0 if keep_all else 0.0

    def totals(rate: Column) -> np.ndarray:
        sums = [F.sum(F.col("tokens") * F.get("shares", F.lit(d)) * rate) for d in range(count)]
        return np.array([x or 0.0 for x in measured.agg(*(s.alias(f"d{i}") for i, s in enumerate(sums))).first()])

    held = totals(F.lit(1.0))
    weights = np.array([max(targets.get(d, 0.0), 0.0) for d in domains]) * (held > 0)
    if not weights.sum():
        return Mixture((), least)
    weights /= weights.sum()
    total = (held[weights > 0] / weights[weights > 0]).max() if keep_all else held.sum()
    steps: list[tuple[float, ...]] = []
    now = held
    while len(steps) < most_steps and np.abs(now - weights * total).max() > tolerance * total:
        steps.append(tuple(((now - weights * total) / np.maximum(held, 1e-9)).tolist()))
        now = totals(Mixture(tuple(steps), least).rate(F.col("shares")))
    if (miss := np.abs(now - weights * total).max() / total) > tolerance:
        log.warning("after %d steps a domain still misses its weight by %.4f of all tokens", most_steps, miss)
    return Mixture(tuple(steps), least)


def copies(rate: Column, row_id: Column) -> Column:
    """A whole number of copies with the rate as its mean; the same for the same id."""
    drawn = F.pmod(F.xxhash64(row_id, F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    return (F.floor(rate) + (drawn < rate - F.floor(rate)).cast("int")).cast("int")


def document_rates(
    docs: DataFrame, labelled: DataFrame, targets: dict[str, float], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id_col, tokens, membership, rate, copies)`` for every row.

    ``membership`` maps each domain to its share of the document, ``rate`` is
    how often to use it. Null texts have no tokens and even shares; repeated
    rows get the same rate.
    """
    model = fit_domains(docs, labelled, id_col=id_col, text_col=text_col)
    measured = docs.select(F.col(id_col), membership(F.col(text_col), model).alias("m")).select(id_col, "m.*").checkpoint()
    rate = fit_mixture(measured, model.domains, targets).rate(F.col("shares"))
    named = F.map_from_arrays(F.array(*map(F.lit, model.domains)), "shares")
    return measured.select(id_col, "tokens", named.alias("membership"), rate.alias("rate")).withColumn("copies", copies(F.col("rate"), F.col(id_col)))


def mix_documents(
    docs: DataFrame, labelled: DataFrame, targets: dict[str, float], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with rows repeated until domains stand in the target proportions; no document is lost."""
    model = fit_domains(docs, labelled, id_col=id_col, text_col=text_col)
    measured = docs.select(membership(F.col(text_col), model).alias("m")).select("m.*").checkpoint()
    mixture = fit_mixture(measured, model.domains, targets, keep_all=True)
    rated = docs.select(F.struct("*").alias("row"), membership(F.col(text_col), model).alias("m"))
    repeats = F.array_repeat(F.lit(0), copies(mixture.rate(F.col("m.shares")), F.col("row")[id_col]))
    return rated.select("row", F.explode(repeats)).select("row.*")
