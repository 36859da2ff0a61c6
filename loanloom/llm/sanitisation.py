"""Redact personal data and the terms that could disclose it (Sánchez and Batet, 2016).

An entity ``c`` has information content ``-log p(c)``, and its pointwise mutual information (PMI) with a term ``t`` is
``log(p(c | t) / p(c))``. The term's disclosure is the PMI divided by the information content: 0 if it is independent of
the entity, and 1 if it fully identifies it. Both are estimated from the whole corpus. Terms above the disclosure
threshold are replaced by their nearest safe generalisation, or removed. This applies to every document, including those
that do not mention the entity.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loanloom.llm.batches import slices
from loanloom.llm.corpus import left_join_lookup, broadcast_if_small, texts
from loanloom.llm.identifiers import Span, normalise_entity, find_identifiers
from loanloom.llm.shingles import compute_shingle_sets
from loanloom.operators.frames import aggregate
from loanloom.operators.joins import lookup_join
from loanloom.workspace import checkpoint, releasing_checkpoints

_TERM_PATTERN = re.compile(r"\w+")
_TERM_LIST_TYPE = pa.list_(pa.string())
_CONTENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "witness": pa.int64(), "terms": _TERM_LIST_TYPE}
)
_MENTIONS_SCHEMA = _CONTENTS_SCHEMA.append(pa.field("entities", _TERM_LIST_TYPE))
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_SANITISED_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "spans": pa.list_(_SPAN_TYPE)}
)


def _min_shingle_hashes(strings: pa.Array) -> np.ndarray:
    """Fingerprint each text by its minimum shingle hash, so duplicates and most near-duplicates are counted once."""
    hashes, offsets = compute_shingle_sets(strings, width=5)
    return np.where(
        np.diff(offsets) > 0,
        np.append(hashes, np.uint64(0))[offsets[:-1]].view(np.int64),
        0,
    )


@dataclass(frozen=True)
class SanitisationPolicy:
    """Redaction targets and thresholds. Terms are lowercased alphanumeric tokens.

    ``protected`` terms are treated as entities in addition to direct identifiers. A term co-occurs with an entity if
    both appear anywhere in the same text. Only statistically significant pairs are evaluated; ``chance_terms`` bounds
    the expected number of false positive terms per entity. ``broader`` maps a term to its generalisation and is
    followed transitively.
    """

    max_disclosure: float = 0.95
    chance_terms: float = 0.05
    protected: Collection[str] = frozenset()
    broader: Mapping[str, str] = field(default_factory=dict)

    def _generalisations(self, term: str) -> list[str]:
        chain = [term]
        while self.broader.get(chain[-1], term) not in chain:
            chain.append(self.broader[chain[-1]])
        return chain[1:]

    def _terms(self, text: str) -> list[str]:
        """Return the text's distinct terms, including generalisations so that their disclosure is also measured."""
        terms = set(map(str.lower, _TERM_PATTERN.findall(" ".join(set(text.split())))))
        generalisable = terms.intersection(self.broader) if self.broader else ()
        return list(
            terms.union(*map(self._generalisations, generalisable))
            if generalisable
            else terms
        )

    def _entities(self, text: str) -> list[Span]:
        spans = find_identifiers(text)
        if self.protected:
            spans += (
                Span("protected", *m.span())
                for m in _TERM_PATTERN.finditer(text)
                if m[0].lower() in self.protected
            )
        return sorted(spans, key=lambda span: span.start)

    def mention_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each document's entities and terms. Terms are extracted only from documents that contain an entity."""
        for batch in slices(batches, 2**21):
            strings = batch["text"].to_pylist()
            entities = [
                list({normalise_entity(text, span) for span in self._entities(text)})
                for text in strings
            ]
            terms = [
                self._terms(text) if mentions else []
                for text, mentions in zip(strings, entities, strict=True)
            ]
            yield pa.record_batch(
                [batch["doc_id"], _min_shingle_hashes(batch["text"]), terms, entities],
                _MENTIONS_SCHEMA,
            )

    def content_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2**21):
            terms = [self._terms(text) for text in batch["text"].to_pylist()]
            yield pa.record_batch(
                [batch["doc_id"], _min_shingle_hashes(batch["text"]), terms],
                _CONTENTS_SCHEMA,
            )

    def disclosing(self, pairs: DataFrame, num_docs: int) -> DataFrame:
        """Return the entity-term pairs that violate the policy, with their ``disclosure``.

        Underestimating the document frequency ``with_term`` can only add pairs to the result.

        One co-occurrence is excluded from ``together`` because it only selects the term as one of the ``tried``
        candidates. Significance is tested on the term's remaining documents, using a Chernoff bound on the probability
        that so many of them contain the entity by chance.
        """
        successes = F.col("together") - 1
        trials = F.col("with_term") - 1
        base_rate = (F.col("with_entity") - 1) / max(num_docs - 1, 1)
        log_likelihood_ratio = sum(
            F.coalesce(
                count * F.log(F.try_divide(count, trials * probability)), F.lit(0.0)
            )
            for count, probability in (
                (successes, base_rate),
                (trials - successes, 1 - base_rate),
            )
        )
        is_significant = (successes > trials * base_rate) & (
            log_likelihood_ratio >= F.log(F.col("tried") / self.chance_terms)
        )
        disclosure = F.expr(
            f"1 - try_divide(ln(together / with_term), ln(with_entity / {num_docs}))"
        )
        return pairs.withColumn("disclosure", disclosure).where(
            is_significant & (F.col("disclosure") > self.max_disclosure)
        )

    def _sanitised(
        self, text: str, disclosive_terms: set[str]
    ) -> tuple[str, list[Span]]:
        spans = self._entities(text)
        if disclosive_terms:
            covered = np.zeros(len(text), bool)
            for span in spans:
                covered[span.start : span.end] = True
            matches = (
                match
                for match in _TERM_PATTERN.finditer(text)
                if match[0].lower() in disclosive_terms
            )
            spans += (
                Span("revealing", *match.span())
                for match in matches
                if not covered[slice(*match.span())].all()
            )
            spans.sort(key=lambda span: span.start)

        segments, cursor = [], 0
        for span in spans:
            if span.end > cursor:
                segments += [
                    text[cursor : span.start],
                    self._replacement(
                        text[span.start : span.end], span.kind, disclosive_terms
                    ),
                ]
                cursor = span.end
        return "".join([*segments, text[cursor:]]), spans

    def _replacement(self, value: str, kind: str, disclosive_terms: set[str]) -> str:
        if kind not in ("protected", "revealing"):
            return f"[{kind.upper()}]"
        safe_terms = (
            term
            for term in self._generalisations(value.lower())
            if term not in disclosive_terms and term not in self.protected
        )
        return next(safe_terms, "[REMOVED]")

    def sanitise_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2**21):
            rows = zip(
                batch["text"].to_pylist(), batch["revealing"].to_pylist(), strict=True
            )
            cleaned, spans = zip(
                *(self._sanitised(text, set(terms or ())) for text, terms in rows),
                strict=True,
            )
            yield pa.record_batch([batch["doc_id"], cleaned, spans], _SANITISED_SCHEMA)


def _group_recurring_entities(mentions: DataFrame) -> DataFrame:
    """Assign a shared group key (``circle``) to entities that occur in exactly the same documents.

    Entities found in only one document are dropped, since they cannot produce a significant pair. Grouping means that
    a list of a thousand addresses appearing twice is joined to its terms once instead of a thousand times.
    """
    aggs = {"with_entity": "count(*)", "circle": "bit_xor(xxhash64(witness))"}
    return aggregate(
        mentions.select("entity", "witness").distinct(), ["entity"], aggs
    ).where("with_entity > 1")


def _filter_postings_by_terms(postings: DataFrame, pairs: DataFrame) -> DataFrame:
    terms = checkpoint(pairs.selectExpr("term", "true AS is_listed").distinct())
    if terms.isEmpty():
        return postings.limit(0)
    return (
        left_join_lookup(postings, terms, "term", ["doc_id"])
        .where("is_listed")
        .drop("is_listed")
    )


def _find_disclosive_pairs(
    docs: DataFrame, policy: SanitisationPolicy
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the disclosive (entity group, term) pairs, the entity groups, and the postings of the candidate terms.

    A term's document frequency is first counted over documents with a recurring entity, then over documents with any
    entity. Each count is a lower bound on its corpus frequency and so gives an upper bound on its disclosure. This
    prunes common words, which would otherwise dominate the postings, before the full corpus scan.
    """
    extracted = checkpoint(
        docs.mapInArrow(policy.mention_batches, from_arrow_schema(_MENTIONS_SCHEMA))
    )
    num_docs = max(extracted.select("witness").distinct().count(), 1)
    mentions = extracted.select(
        "doc_id", "witness", F.explode("entities").alias("entity")
    )
    entity_groups = checkpoint(_group_recurring_entities(mentions))
    doc_groups = lookup_join(
        mentions, entity_groups, ["entity"], ["doc_id"], "inner"
    ).select("doc_id", "circle", "with_entity")
    doc_groups = checkpoint(doc_groups.distinct())

    def filter_disclosive(pairs: DataFrame, postings: DataFrame) -> DataFrame:
        doc_frequencies = aggregate(
            postings, ["term"], {"with_term": "count(DISTINCT witness)"}
        )
        pair_counts = lookup_join(
            pairs.drop("with_term"), doc_frequencies, ["term"], ["circle"]
        )
        return checkpoint(policy.disclosing(pair_counts, num_docs))

    cooccurrences = extracted.join(doc_groups, "doc_id").selectExpr(
        "circle", "with_entity", "witness", "explode(terms) AS term"
    )
    pairs = checkpoint(
        aggregate(
            cooccurrences,
            ["circle", "with_entity", "term"],
            {"together": "count(DISTINCT witness)"},
        )
    )
    terms_per_group = aggregate(pairs, ["circle"], {"tried": "count(*)"})
    recurring_pairs = checkpoint(
        lookup_join(pairs.where("together > 1"), terms_per_group, ["circle"], ["term"])
    )
    entity_doc_postings = extracted.selectExpr(
        "doc_id", "witness", "explode(terms) AS term"
    )
    candidates = filter_disclosive(
        recurring_pairs, entity_doc_postings.join(doc_groups, "doc_id", "left_semi")
    )
    candidates = filter_disclosive(
        candidates, _filter_postings_by_terms(entity_doc_postings, candidates)
    )

    contents = docs.mapInArrow(
        policy.content_batches, from_arrow_schema(_CONTENTS_SCHEMA)
    )
    all_postings = contents.selectExpr("doc_id", "witness", "explode(terms) AS term")
    postings = checkpoint(_filter_postings_by_terms(all_postings, candidates))
    return filter_disclosive(candidates, postings), entity_groups, postings


@releasing_checkpoints
def term_disclosures(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return each ``entity`` and ``term`` whose ``disclosure`` exceeds the threshold, for reviewing the policy."""
    pairs, entity_groups, _ = _find_disclosive_pairs(texts(docs), policy)
    return pairs.join(entity_groups, "circle").select("entity", "term", "disclosure")


@releasing_checkpoints
def _find_disclosive_terms(docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Collect each document's disclosive terms into ``revealing``, omitting documents that have none."""
    pairs, _, postings = _find_disclosive_pairs(docs, policy)
    return (
        _filter_postings_by_terms(postings, pairs)
        .groupBy("doc_id")
        .agg(F.collect_list("term").alias("revealing"))
    )


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return each document's sanitised ``text`` and the ``spans`` (kind, start, end) redacted from the original.

    Identifiers are always replaced by their kind in brackets. Spans of different kinds may overlap. An entity present
    in every text has zero information content, so no term discloses it. Null text becomes empty with no spans, and
    empty input returns no rows. Each text is scanned in a single task, in time and memory linear in its length. Null
    and duplicate ids are handled as in ``deduplicate_documents``.
    """
    docs = texts(docs)
    docs_with_terms = docs.join(
        broadcast_if_small(_find_disclosive_terms(docs, policy)), "doc_id", "left"
    )
    return docs_with_terms.mapInArrow(
        policy.sanitise_batches, from_arrow_schema(_SANITISED_SCHEMA)
    )
