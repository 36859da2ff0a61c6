"""Helpers for building small test corpora. All text is synthetic, including the addresses and numbers."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table, make_df

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}
TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "benchmark": {"item_id": "bigint", "text": "string"},
    "labels": {"doc_id": "bigint", "toxic": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}
# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "kept",
    "size",
    "count",
    "row",
    "words",
    "score",
    "component",
    "copies",
    "term",
    "odd.name`",
)

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def word(rng):
    return "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 3, 3, 4])))


def generate_text(rng, num_words):
    """Generate random words with occasional sentence and line breaks."""
    return " ".join(
        word(rng) + rng.choices(["", ".", ".\n"], [45, 4, 1])[0]
        for _ in range(num_words)
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = word(rng)
    return " ".join(words)


def make_document_rows(texts, **columns):
    return [
        {"doc_id": doc_id, "text": text, **columns} for doc_id, text in enumerate(texts)
    ]


def documents(spark, texts, **columns):
    return make_df(spark, make_document_rows(texts, **columns), DOCUMENTS_SCHEMA)


def collect_by_doc_id(df):
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def write_corpus(folder, **tables):
    """Write every corpus table to ``folder`` with ``CONFLICTING_COLUMNS`` added. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = [
            row | dict.fromkeys(CONFLICTING_COLUMNS, "x")
            for row in tables.get(name, [])
        ]
        pq.write_table(
            make_arrow_table(
                rows, schema | dict.fromkeys(CONFLICTING_COLUMNS, "string")
            ),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def odd_corpus():
    """Build edge-case tables: nulls in every column, empty and very long texts, ties, and duplicate rows and IDs."""
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(60, 200)) for _ in range(60)]
    texts += [
        texts[0],
        texts[0].upper(),
        apply_random_edits(rng, texts[1], 1),
        None,
        "",
        " \n\t",
        "one",
        "名前 😀 \x00 ÉÀ <|endoftext|>",
    ]
    texts += [
        generate_text(rng, 60_000),
        "spam " * 30_000,
        "x" * 50_000,
        f"{texts[2]} write to ann@example.com or +1 (555) 010-0199",
    ]
    rows = [
        row
        | {"lang": ("en", "de", None)[n % 3], "source": ("a", "b", "B", None)[n % 4]}
        for n, row in enumerate(make_document_rows(texts))
    ]
    rows += [rows[3], rows[4] | {"text": None}, {"doc_id": None, "text": texts[5]}]
    benchmark_texts = [" ".join(texts[6].split()[10:30]), "ONE", None, "", "spam " * 12]
    urls = [
        "https://a.example.org/es/1",
        "HTTP://B.Example.COM?x",
        None,
        "no scheme",
        "ftp://",
        "x://" + "long." * 9000,
    ]
    return {
        "documents": rows,
        "benchmark": [
            {"item_id": n, "text": text} for n, text in enumerate(benchmark_texts)
        ]
        * 2
        + [{"text": texts[7][:300]}],
        "labels": [{"doc_id": n, "toxic": (0, 0, 1, None)[n % 4]} for n in range(80)]
        * 2
        + [{"toxic": 1}],
        "pages": [
            {"page_id": n or None, "url": url, "html": (None, "", "<p>" * 9000)[n % 3]}
            for n, url in enumerate(urls)
        ]
        * 2,
    }
