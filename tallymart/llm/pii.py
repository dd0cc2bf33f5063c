"""PII detection and redaction with a semi-Markov conditional random field (CRF).

The CRF scores each candidate segment on span-level features, such as its shape, digit count, check digit and preceding
words, and predicts boundaries and entity kinds jointly. Its predictions are added to the regex matches, which are
always retained. Both operators run in a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import batched, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.documents import (
    limit_arrow_batch_size,
    map_texts,
    slice_text_batches,
    sanitize_text,
)
from tallymart.llm.pii_examples import Example, generate_synthetic_examples
from tallymart.llm.pii_patterns import Span, find_pattern_spans
from tallymart.llm.pii_segments import ANCHOR_PATTERN, FEATURE_BITS, Tokens
from tallymart.llm.semi_crf import Batch, Segments, SemiCrf

PATTERN_KINDS = ("email", "ip", "card", "phone")

_TRAINING_BATCH_SIZE = 32
_SPAN_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "kind": pa.string(),
        "by_pattern": pa.bool_(),
    }
)


@dataclass(frozen=True)
class PiiTagger:
    """A PII tagger backed by a trained CRF whose labels are ``kinds``."""

    kinds: tuple[str, ...]
    field: SemiCrf

    @classmethod
    def train(
        cls, examples: Iterable[Example] | None = None, max_examples: int = 6000
    ) -> PiiTagger:
        """Train on at most ``max_examples`` annotated sentences.

        Synthetic examples are used by default. They extend coverage beyond the regex patterns to local phone numbers,
        IPv6, IBANs, national ids, secrets, names after a title, street addresses and birth dates.
        """
        train_examples = list(
            islice(
                (
                    generate_synthetic_examples(max_examples)
                    if examples is None
                    else examples
                ),
                max_examples,
            )
        )
        kinds = (
            *PATTERN_KINDS,
            *sorted(
                {span.kind for _, spans in train_examples for span in spans}
                - {*PATTERN_KINDS}
            ),
        )
        batches = [
            batch
            for chunk in batched(train_examples, _TRAINING_BATCH_SIZE)
            if (batch := _build_labelled_batch(chunk, kinds))
        ]
        return cls(kinds, SemiCrf.fit(batches, 1 << FEATURE_BITS, len(kinds)))

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the spans predicted by the CRF alone for each text."""
        tokens = Tokens(texts)
        text_starts = tokens.characters.text_starts
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        for start_token, end, label in self.field.decode(tokens.candidates()):
            text_index = (
                np.searchsorted(text_starts, tokens.starts[start_token], side="right")
                - 1
            )
            start, end = (
                int(offset - text_starts[text_index])
                for offset in (tokens.starts[start_token], tokens.ends[end - 1])
            )
            spans_by_text[text_index].append(Span(start, end, self.kinds[label]))
        return spans_by_text

    def spans(self, texts: pa.Array) -> list[list[tuple[int, int, str, bool]]]:
        """Return each text's (start, end, kind, by_pattern) spans, sorted by start and then by order in ``kinds``."""
        spans_by_text: list[list[tuple[int, int, str, bool]]] = [
            [] for _ in range(len(texts))
        ]
        row_indices = pc.indices_nonzero(
            pc.match_substring_regex(texts, ANCHOR_PATTERN)
        )
        candidate_texts = texts.take(row_indices).to_pylist()
        for row_index, text, crf_spans in zip(
            row_indices.to_pylist(), candidate_texts, self.tag(candidate_texts)
        ):
            pattern_spans, is_covered = find_pattern_spans(text), np.zeros(
                len(text), bool
            )
            for span in pattern_spans:
                is_covered[span.start : span.end] = True
            extra_spans = [
                (*span, False)
                for span in crf_spans
                if not is_covered[span.start : span.end].all()
            ]
            all_spans = [(*span, True) for span in pattern_spans] + extra_spans
            spans_by_text[row_index] = sorted(
                all_spans,
                key=lambda span: (span[0], self.kinds.index(span[2]), span[1]),
            )
        return spans_by_text


def find_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` for each input row, including duplicate rows.

    A span has ``start`` and exclusive ``end`` offsets in code points, ``kind`` and ``by_pattern``. Spans are sorted by
    start and then by order in ``tagger.kinds``. CRF spans fully covered by regex matches are omitted. A null or empty
    text has no spans.
    """
    return map_texts(
        docs.select("doc_id", sanitize_text()),
        lambda batch: [pa.array(tagger.spans(batch["text"]), pa.list_(_SPAN_TYPE))],
        "spans array<struct<start:bigint, end:bigint, kind:string, by_pattern:boolean>>",
    )


def redact_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``. No rows are dropped.

    Overlapping spans are merged and take the first span's kind. A null text stays null.
    """

    def redact(texts: pa.Array) -> pa.Array:
        chunks = [
            batch["text"]
            for batch in slice_text_batches(
                [pa.record_batch({"text": texts.fill_null("")})]
            )
        ]
        redacted = [
            pa.array(
                map(_redact_spans, chunk.to_pylist(), tagger.spans(chunk)), texts.type
            )
            for chunk in chunks
        ]
        return pc.if_else(
            texts.is_valid(), pa.concat_arrays([texts[:0], *redacted]), texts
        )

    text = F.make_valid_utf8(F.col("text").cast("string"))
    return limit_arrow_batch_size(docs).withColumn(
        "text", F.arrow_udf(redact, "string")(text)
    )


def _redact_spans(text: str, spans: Sequence[tuple[int, int, str, bool]]) -> str:
    parts, cursor = [], 0
    for start, end, kind, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _build_labelled_batch(
    examples: Sequence[Example], kinds: Sequence[str]
) -> Batch | None:
    """Label the examples' candidate segments. Annotated spans that aren't candidates can't be learnt and are skipped."""
    tokens = Tokens([text for text, _ in examples])
    blocks = [block for block in tokens.candidates() if len(block.starts)]
    if not blocks:
        return None
    starts, ends, features = map(np.concatenate, zip(*blocks))
    text_starts = tokens.characters.text_starts
    label_by_span = {
        (offset + span.start, offset + span.end): kinds.index(span.kind)
        for (_, spans), offset in zip(examples, text_starts.tolist())
        for span in spans
    }
    char_spans = zip(tokens.starts[starts].tolist(), tokens.ends[ends - 1].tolist())
    sequence_ids = np.searchsorted(text_starts, tokens.starts[starts], side="right") - 1
    sequence_starts = np.searchsorted(tokens.starts, text_starts)[sequence_ids]
    segments = Segments(starts - sequence_starts, ends - sequence_starts, features)
    return Batch(
        segments,
        sequence_ids,
        np.array([label_by_span.get(char_span, -1) for char_span in char_spans]),
    )
