"""PII detection with a skip-chain conditional random field (CRF).

Regex patterns detect fixed-format PII. The CRF adds names, secrets and numbers in local formats.
Its nodes are a document's tokens; a lowercase word needs a node only if at least one of its
mentions has evidence. Chain edges connect adjacent tokens, and skip edges connect distant tokens
that are identical or similar. Labels therefore propagate from one "Dr. Okafor" to every "Okafor"
and "okafor", from an email address to the names it contains, and from a full phone number to its
short form. Each document is labelled within its input partition, without a shuffle.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, octet_length, when

from orderloom.llm.arrays import to_string_array
from orderloom.llm.crf import ConditionalRandomField, Graph
from orderloom.llm.features import SparseMatrix, bounded_sample
from orderloom.llm.pii_patterns import PATTERN_KINDS, Span, digits_of, pattern_spans
from orderloom.llm.workers import add_computed_columns, temp_column_name, encode_utf8

LABELS = ("none", *PATTERN_KINDS, "name", "secret")
# Trigger words that indicate the label of the next token.
CUE_WORDS = {
    "name": "mr mrs ms miss dr prof dear herr frau mme monsieur madame sr sra señor señora",
    "phone": "phone telephone tel call fax mobile telefon téléphone teléfono",
    "card": "card visa mastercard karte carte tarjeta",
    "secret": "password passwd pwd token secret api_key apikey passwort contraseña",
}
FILLER_WORDS = frozenset("me us at on is no number".split())
ROLE_MAILBOXES = frozenset(
    "info admin mail contact support service sales help office team".split()
)
# Publicly documented access key formats.
API_KEY_PATTERN = r"AKIA[0-9A-Z]{16}|ghp_[0-9A-Za-z]{36}"

_CUES = {word: label for label, words in CUE_WORDS.items() for word in words.split()}
# Prefilter: a text that does not match has no tokens with evidence, so it needs no graph.
_EVIDENCE_PATTERN = rf"(?i)[0-9@]|\b(?:name\W+is|{'|'.join(_CUES)})\b|{API_KEY_PATTERN}"
_TOKEN = re.compile(r"(\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?!\w))|\w++(?:[+/-]\w++)*+")
_API_KEY = re.compile(API_KEY_PATTERN)

# Feature offsets: whether similar or adjacent tokens have evidence, the token's own evidence for
# each label, and the hash of the previous word.
_UNSUPPORTED = 0
_SUPPORTED = 1
_EVIDENCE = 2
_CONTEXT = 2 + len(LABELS)
_CONTEXT_BUCKETS = 4096
_CHAIN, _SKIP = 0, 1
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


def build_prior_crf() -> ConditionalRandomField:
    """Build the initial CRF, whose weights favour direct evidence and agreement of linked tokens."""
    unary = np.zeros((_CONTEXT + _CONTEXT_BUCKETS, len(LABELS)))
    unary[_UNSUPPORTED, 1:], unary[_SUPPORTED, 1:] = -8, -1.5
    unary[_EVIDENCE:_CONTEXT] = 6 * np.eye(len(LABELS))
    pairwise = np.zeros((2, len(LABELS), len(LABELS)))
    none_idx, email_idx, name_idx = (
        LABELS.index(label) for label in ("none", "email", "name")
    )
    pairwise[_CHAIN, name_idx, none_idx] = -4
    pairwise[_SKIP] = 4 * np.eye(len(LABELS))
    pairwise[_SKIP, email_idx, name_idx] = pairwise[_SKIP, name_idx, email_idx] = 4
    return ConditionalRandomField(unary, pairwise)


def fit_pii(
    docs: DataFrame, max_rows: int = 2000, max_text_bytes: int = 20_000
) -> ConditionalRandomField:
    """Train the CRF with weak supervision on a sample of `max_rows` documents.

    Only sampled texts that contain a digit or @ and are at most `max_text_bytes` long are used.
    Tokens with direct evidence get that label, unsupported tokens get "none", and the rest stay
    unlabelled. Training adapts the weights from `build_prior_crf` to the corpus; they are
    unchanged if no texts qualify.
    """
    eligible_text = when(octet_length("text") <= max_text_bytes, encode_utf8()).alias(
        "text"
    )
    sample = bounded_sample(docs.select("doc_id", eligible_text), max_rows)
    sample = sample.filter(col("text").cast("string").rlike("[0-9@]")).collect()
    builder = _GraphBuilder()
    for text in (bytes(row.text).decode(errors="replace") for row in sample):
        builder.add(text, pattern_spans(text))
    return build_prior_crf().fitted(
        builder.build(), builder.weak_labels(), precision=4.0, steps=10
    )


def find_pii(docs: DataFrame, crf: ConditionalRandomField) -> DataFrame:
    """Add `pattern_spans` (regex matches) and `spans` (regex matches plus CRF predictions).

    Each span has a `kind`, a `start` and an exclusive `end`, with offsets in code points. Spans are
    sorted by start, then by kind in `LABELS` order. Existing columns with these two names are
    overwritten; all rows and other columns are preserved. Null and empty texts have no spans, and
    long texts are not truncated.
    """

    def detect_batch(texts: pa.Array) -> list:
        columns = [[[]] * len(texts), [[]] * len(texts)]
        for row_idx, _, regex_spans, spans in _label_texts(crf, texts):
            columns[0][row_idx], columns[1][row_idx] = regex_spans, spans
        return columns

    return add_computed_columns(
        docs, f"pattern_spans {_SPANS_SCHEMA}, spans {_SPANS_SCHEMA}", detect_batch
    )


def redact_pii(docs: DataFrame, crf: ConditionalRandomField) -> DataFrame:
    """Replace each span that `find_pii` detects in `text` with a placeholder such as [EMAIL].

    Overlapping spans are merged. Texts without spans, including nulls, are unchanged. All rows and
    other columns are preserved.
    """

    def redact_batch(texts: pa.Array) -> list:
        redacted = [None] * len(texts)
        for row_idx, text, _, spans in _label_texts(crf, texts):
            parts, cursor = [], 0
            for kind, start, end in spans:
                if start >= cursor:
                    parts += [text[cursor:start], f"[{kind.upper()}]"]
                cursor = max(cursor, end)
            redacted[row_idx] = "".join([*parts, text[cursor:]])
        return [redacted]

    redacted_col = temp_column_name()
    docs = add_computed_columns(docs, f"{redacted_col} string", redact_batch)
    return docs.withColumn("text", coalesce(redacted_col, "text")).drop(redacted_col)


def _label_texts(
    crf: ConditionalRandomField, texts: pa.Array
) -> Iterator[tuple[int, str, list[Span], list[Span]]]:
    """Yield (row index, text, pattern spans, all spans) for each text that contains PII."""
    builder, documents = _GraphBuilder(), []
    has_evidence = pc.match_substring_regex(to_string_array(texts), _EVIDENCE_PATTERN)
    for row_idx in pc.indices_nonzero(has_evidence).to_pylist():
        text = texts[row_idx].as_py().decode(errors="replace")
        regex_spans = pattern_spans(text)
        documents.append((row_idx, text, regex_spans, builder.add(text, regex_spans)))
    labels = (
        crf.marginals(builder.build(trust_patterns=True))[0].argmax(axis=1).tolist()
    )
    for row_idx, text, regex_spans, nodes in documents:
        spans = regex_spans + _extract_entity_spans(
            zip(builder.tokens[nodes], labels[nodes])
        )
        if spans:
            yield row_idx, text, regex_spans, sorted(
                spans, key=lambda s: (s.start, LABELS.index(s.kind))
            )


class _Token(NamedTuple):
    start: int
    end: int
    is_pattern: bool
    possible: tuple[str, ...]
    evidence: str | None
    similarity_keys: tuple[str, ...]
    word_before: str
    continues: bool


def _extract_entity_spans(labelled_tokens: Iterable[tuple[_Token, int]]) -> list[Span]:
    """Return spans for labelled tokens not matched by a pattern, merging adjacent name tokens."""
    spans: list[Span] = []
    for token, label in labelled_tokens:
        if label and not token.is_pattern:
            kind, start = LABELS[label], token.start
            is_adjacent = spans and token.continues and spans[-1].end + 1 == start
            if is_adjacent and spans[-1].kind == kind == "name":
                start = spans.pop().start
            spans.append(Span(kind, start, token.end))
    return spans


def _extract_candidate_tokens(text: str, regex_spans: list[Span]) -> list[_Token]:
    """Return candidate PII tokens in order. A second pass finds mentions preceding their evidence."""
    tokens = list(_scan(text, regex_spans, set()))
    known_words = _words_with_evidence(tokens)
    return list(_scan(text, regex_spans, known_words)) if known_words else tokens


def _words_with_evidence(tokens: list[_Token]) -> set[str]:
    """Return the lowercased words that have evidence. Evidence for a name covers all its words."""
    keys, in_name = set(), False
    for token in tokens:
        extends_name = in_name and token.continues and "name" in token.possible
        in_name = token.evidence == "name" or extends_name
        if token.evidence or in_name:
            keys.update(token.similarity_keys)
    return {key for key in keys if key.replace("-", "").isalpha()}


def _scan(
    text: str, regex_spans: list[Span], known_words: set[str]
) -> Iterator[_Token]:
    """Yield tokens that look like PII or are in `known_words`. Each pattern span is one token."""
    cursor, prev_word = 0, ""
    for kind, start, end in regex_spans:
        if start >= cursor:
            prev_word = yield from _tokenize_between_patterns(
                text, cursor, start, known_words
            )
            matched_text = text[start:end]
            if kind == "email":
                keys = _extract_email_names(matched_text)
            else:
                keys = () if kind == "ip" else (_number_key(matched_text),)
            yield _Token(start, end, True, (kind,), kind, keys, prev_word, False)
        cursor = max(cursor, end)
    yield from _tokenize_between_patterns(text, cursor, len(text), known_words)


def _tokenize_between_patterns(
    text: str, start: int, end: int, known_words: set[str]
) -> Iterator[_Token]:
    """Yield the candidate tokens of a segment between pattern spans, then return its last word."""
    prev_word = ""
    prev_end = start
    cue = None
    last_node_end = None
    prev_is_lower_mention = False
    for match in _TOKEN.finditer(text, start, end):
        word, lower = match[0], match[0].lower()
        next_cue = "name" if lower == "is" and prev_word == "name" else _CUES.get(lower)
        needs_node = word != lower or not word.isalpha() or lower in known_words
        if (cue or needs_node) and not next_cue:
            separator = text[prev_end : match.start()]
            candidate_labels = ("secret",)
            if match[1]:
                candidate_labels += ("phone", "card")
            elif word[0].isupper() and word.replace("-", "").isalpha():
                candidate_labels += ("name",)
            evidence = (
                "secret"
                if _API_KEY.fullmatch(word)
                else _label_from_cue(cue, separator, candidate_labels)
            )
            if evidence or needs_node:
                keys = (_number_key(word) if match[1] else lower,)
                extends_chain = separator == " " and last_node_end == prev_end
                is_lower_mention = (
                    lower in known_words
                    and not evidence
                    and "name" not in candidate_labels
                )
                if is_lower_mention:
                    candidate_labels += ("name",)
                # A lowercase mention is not evidence for adjacent unknown words.
                if is_lower_mention or prev_is_lower_mention:
                    extends_chain = (
                        extends_chain
                        and prev_word in known_words
                        and lower in known_words
                    )
                yield _Token(
                    *match.span(),
                    False,
                    candidate_labels,
                    evidence,
                    keys,
                    prev_word,
                    extends_chain,
                )
                last_node_end = match.end()
                prev_is_lower_mention = is_lower_mention
        if not (cue in ("phone", "card") and lower in FILLER_WORDS):
            cue = next_cue
        prev_word, prev_end = lower, match.end()
    return prev_word


def _label_from_cue(
    cue: str | None, separator: str, candidate_labels: tuple[str, ...]
) -> str | None:
    """Return the label a cue implies for the token after `separator`. Secrets require = or :."""
    valid_separators = ("=", ":") if cue == "secret" else ("", ".", ":", ".:")
    return (
        cue
        if cue in candidate_labels and separator.strip(" \"'") in valid_separators
        else None
    )


def _extract_email_names(address: str) -> tuple[str, ...]:
    """Extract names from a local part like "first.last" or "f_last". Skip ambiguous single words."""
    parts = dict.fromkeys(re.findall("[a-z]+", address.partition("@")[0].lower()))
    is_personal = len(parts) > 1 and ROLE_MAILBOXES.isdisjoint(parts)
    return tuple(part for part in parts if is_personal and len(part) > 2)


def _number_key(number: str) -> str:
    """Return the last seven digits of a number as its similarity key."""
    return digits_of(number)[-7:]


class _GraphBuilder:
    """Accumulates CRF nodes and edges for a batch of documents."""

    def __init__(self) -> None:
        self.tokens: list[_Token] = []
        self._supported: list[bool] = []
        self._entries: list[tuple[int, int, float]] = []
        self._edges: tuple[list, list] = ([], [])

    def add(self, text: str, regex_spans: list[Span]) -> slice:
        """Add a document and return the slice of its node indices."""
        first_node = len(self.tokens)
        self.tokens += _extract_candidate_tokens(text, regex_spans)
        nodes = range(first_node, len(self.tokens))
        nodes_by_key = defaultdict(list)
        for node, token in enumerate(self.tokens[first_node:], first_node):
            self._supported.append(
                bool(token.evidence or token.continues and self._supported[-1])
            )
            for key in token.similarity_keys:
                nodes_by_key[key].append(node)
        for group in nodes_by_key.values():
            self._link(group)
        for node in nodes:
            group_sizes = (
                len(nodes_by_key[key]) for key in self.tokens[node].similarity_keys
            )
            self._describe(node, max(group_sizes, default=1))
        return slice(first_node, len(self.tokens))

    def _link(self, group: list[int]) -> None:
        """Link each mention to the previous one and the first supported one, avoiding a clique."""
        hub = next((node for node in group if self._supported[node]), group[0])
        others = [node for node in group if node != hub]
        self._edges[_SKIP].extend(
            [*((hub, node) for node in others), *zip(others, others[1:])]
        )
        for node in others:
            self._supported[node] |= self._supported[hub]

    def _describe(self, node: int, group_size: int) -> None:
        token = self.tokens[node]
        if token.continues:
            self._edges[_CHAIN].append((node - 1, node))
            self._supported[node] |= self._supported[node - 1]
        # Split the prior across supported mentions so those without evidence cannot dominate.
        prior_idx, weight = (
            (_SUPPORTED, 1 / group_size) if self._supported[node] else (_UNSUPPORTED, 1)
        )
        context_idx = (
            _CONTEXT + zlib.crc32(token.word_before.encode()) % _CONTEXT_BUCKETS
        )
        self._entries += [(node, prior_idx, weight), (node, context_idx, weight)]
        if token.evidence:
            self._entries.append((node, _EVIDENCE + LABELS.index(token.evidence), 1.0))

    def build(self, trust_patterns: bool = False) -> Graph:
        rows, columns, values = np.array(self._entries).reshape(-1, 3).T
        features = SparseMatrix(
            len(self.tokens), rows.astype(int), columns.astype(int), values
        )
        allowed_labels = _label_masks(
            (
                token.possible
                if trust_patterns and token.is_pattern
                else ("none", *token.possible)
            )
            for token in self.tokens
        )
        return Graph(
            features,
            allowed_labels,
            tuple(np.array(e, int).reshape(-1, 2) for e in self._edges),
        )

    def weak_labels(self) -> np.ndarray:
        return _label_masks(
            (
                (token.evidence,)
                if token.evidence
                else LABELS if is_supported else ("none",)
            )
            for token, is_supported in zip(self.tokens, self._supported)
        )


def _label_masks(label_sets: Iterable[tuple[str, ...]]) -> np.ndarray:
    label_set_ids: dict[tuple[str, ...], int] = {}
    mask_indices = [
        label_set_ids.setdefault(labels, len(label_set_ids)) for labels in label_sets
    ]
    masks = np.array(
        [[label in labels for label in LABELS] for labels in label_set_ids], bool
    )
    return masks.reshape(-1, len(LABELS))[mask_indices]
