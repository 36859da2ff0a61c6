"""Scan for credentials with regular expressions, using a trigram index to prefilter candidate documents."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loanloom.llm.batches import slices
from loanloom.llm.corpus import broadcast_if_small, texts
from loanloom.llm.trigram_index import build_trigram_index, find_candidates
from loanloom.llm.trigram_query import MATCH_ALL, regex_to_query
from loanloom.workspace import checkpoint, releasing_checkpoints

_MATCH_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int32(), "rule": pa.int32(), "end": pa.int32()}
)


class SecretRule(NamedTuple):
    """Detection rule that reports the leftmost, non-overlapping matches of a Python ``pattern`` under ``re.ASCII``.

    A match is discarded if its capture ``group`` is shorter than ``min_length``. Discarded text is not rescanned.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]++(?:-[^-]++)*+-----END [A-Z ]+-----)?",
    ),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]++\.eyJ[\w-]++\.[\w-]+"),
    SecretRule("bearer", r"(?i)\bbearer +[\w.~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
    SecretRule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
)


@releasing_checkpoints
def scan_for_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = GENERIC_RULES + FORMAT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return the ``spans`` (kind, start, end) of all rule matches in each document's full text.

    ``index`` is the materialised output of ``build_trigram_index`` for these documents, which is worth reusing when
    rules change. If omitted, a temporary index is built. A rule with no required trigram scans every document.

    Offsets are in code points, with an exclusive end. Spans are sorted by start, then by rule order, and spans from
    different rules may overlap. Null or empty text has no spans, and empty input returns no rows. The default rules run
    in time linear in the text length. Null and duplicate ids are handled as in ``deduplicate_documents``.
    """
    index = checkpoint(build_trigram_index(docs)) if index is None else index
    docs = texts(docs)
    queries = [regex_to_query(rule.pattern) for rule in rules]
    index_queries = {
        rule_id: query for rule_id, query in enumerate(queries) if query != MATCH_ALL
    }
    full_scan_rule_ids = [
        rule_id for rule_id in range(len(rules)) if rule_id not in index_queries
    ]

    candidates = docs.join(
        broadcast_if_small(checkpoint(find_candidates(index, index_queries))), "doc_id"
    )
    if full_scan_rule_ids:
        candidates = candidates.unionByName(
            docs.withColumn("queries", F.lit(full_scan_rule_ids))
        )
    matches = candidates.mapInArrow(
        partial(_verify_candidates, tuple(rules)), from_arrow_schema(_MATCH_SCHEMA)
    )

    sorted_matches = F.sort_array(F.collect_list(F.struct("start", "rule", "end")))
    kinds = F.lit([rule.kind for rule in rules]).cast("array<string>")
    spans = F.transform(
        sorted_matches,
        lambda m: F.struct(
            kinds[m.rule].alias("kind"), m.start.alias("start"), m.end.alias("end")
        ),
    )
    doc_spans = docs.select("doc_id").join(
        matches.groupBy("doc_id").agg(spans.alias("spans")), "doc_id", "left"
    )
    return doc_spans.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def _verify_candidates(
    rules: Sequence[SecretRule], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
    for batch in slices(batches, 2**22):
        matches = [
            {
                "doc_id": doc["doc_id"],
                "start": match.start(),
                "rule": rule_id,
                "end": match.end(),
            }
            for doc in batch.to_pylist()
            for rule_id in doc["queries"]
            for match in patterns[rule_id].finditer(doc["text"])
            if len(match[rules[rule_id].group] or "") >= rules[rule_id].min_length
        ]
        yield pa.RecordBatch.from_pylist(matches, _MATCH_SCHEMA)
