"""Tokens by section of a text, from one encoding of the whole text.

Encoding sections one by one would count other tokens than the model sees, as tokens depend on
their neighbours. So the whole text is encoded once, and the byte span of every token is joined
with the spans of the sections. A token that crosses a boundary belongs to the section that
holds most of its bytes, of equal ones to the first. So the counts of a text's sections add up
to its tokens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loomstar.llm.byte_pairs import GROUP_BYTES, share_vocabulary, worker_codec
from loomstar.llm.text_arrays import ragged, slices, text_bytes
from loomstar.sources.tables import read_table


def attribute_tokens(token_ends: np.ndarray, section_ends: np.ndarray) -> np.ndarray:
    """The section of each token. Tokens and sections both cover the same bytes without gaps."""
    starts = np.concatenate(([0], token_ends[:-1]))
    first = np.searchsorted(section_ends, starts, "right")
    last = np.searchsorted(section_ends, token_ends - 1, "right")
    crossing = np.flatnonzero(last > first)
    if len(crossing):
        number = last[crossing] - first[crossing] + 1
        token, section = np.repeat(crossing, number), ragged(first[crossing], number)
        begins = np.concatenate(([0], section_ends[:-1]))
        shared = np.minimum(token_ends[token], section_ends[section]) - np.maximum(starts[token], begins[section])
        order = np.lexsort((section, -shared, token))
        first[crossing] = section[order][np.cumsum(number) - number]
    return first


def count_line_tokens(docs: DataFrame, vocabulary) -> DataFrame:
    """Per line of each text: doc_id, line (from 1), n_bytes with its line feed, and n_tokens.

    An empty or null text has no lines. Repeated documents give repeated rows.
    """

    def count(batches):
        codec = worker_codec(vocabulary)
        sizes = np.array([len(token) for token in codec.tokens], np.int64)
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for first, last in slices(offsets, GROUP_BYTES):
                part, edges = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
                if len(part):
                    ids, _ = codec.encode(part, edges)
                    ends = np.union1d(np.flatnonzero(part == 0x0A) + 1, edges[1:][np.diff(edges) > 0])
                    tokens = np.bincount(attribute_tokens(np.cumsum(sizes[ids]), ends), minlength=len(ends))
                    text = np.searchsorted(edges, ends - 1, "right") - 1
                    line = np.arange(len(ends)) - np.searchsorted(text, text) + 1
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("doc_id").take(pa.array(text + first)),
                            pa.array(line),
                            pa.array(np.diff(ends, prepend=0)),
                            pa.array(tokens.astype(np.int64)),
                        ],
                        ["doc_id", "line", "n_bytes", "n_tokens"],
                    )

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(count, "doc_id long, line long, n_bytes long, n_tokens long")


def document_line_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every line of every document with the 50k vocabulary in TOKENIZER_DIR."""
    return count_line_tokens(read_table(spark, base_dir, "documents"), share_vocabulary(spark))
