"""Matching passages of text to licence templates by the cosine of sparse TF-IDF vectors, inside a task.

Terms are words and pairs of words. A term weighs ``1 + log(count)`` times its inverse frequency among the licences,
so that names and version numbers tell licences apart while their common wording doesn't. A term that no template
has weighs like a common one, which keeps a copyright holder's name from drowning a notice.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridecast.llm.text import (
    split_normalized_words,
    concat_ranges,
    runs,
    value_counts,
    window_hashes,
)

# Lines that begin with a comment marker of a common language.
_COMMENT_PREFIX_PATTERN = r"^\s*(#|//|/\*|\*|--|;|%|<!--)"
# Runs of paragraphs overlap, so they are scored in batches of about this many words.
_BATCH_WORDS = 100_000
# The first word of each of some passages, and their numbers of words.
_Spans = tuple[np.ndarray, np.ndarray]


class TemplateIndex:
    """An inverted index from terms to the templates that hold them."""

    def __init__(self, templates: Mapping[str, Sequence[str]]) -> None:
        self.licenses = np.array(
            [name for name, texts in templates.items() for _ in texts]
        )
        words = split_normalized_words(
            pa.array(
                [text for texts in templates.values() for text in texts], pa.string()
            )
        )
        terms = _Terms(words.hashes())
        lengths = words.lengths()
        self._longest = lengths.max()
        template, term, counts = terms.counted(np.cumsum(lengths) - lengths, lengths)
        occurring, term = np.unique(term, return_inverse=True)
        self._terms = terms.hashes.take(occurring)
        license_number = np.unique(self.licenses, return_inverse=True)[1]
        holders = np.bincount(
            np.unique(term * len(templates) + license_number[template])
            // len(templates)
        )
        self._idf = 1 + np.log(len(templates) / holders)

        weights = (1 + np.log(counts)) * self._idf[term]
        order = np.argsort(term, kind="stable")
        self._first_posting, self._n_postings = runs(term[order])
        self._templates = template[order]
        self._weights = (
            weights / np.sqrt(np.bincount(template, weights**2))[template]
        )[order]

    def matches(
        self, texts: pa.Array, min_cosine: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passage (a row of text, first word and end), template and cosine of every match from ``min_cosine`` up.

        The passages of a text are each line, each paragraph (comment lines or other lines between blank ones), each
        run of paragraphs that the longest template could reach across, and the whole text. A header is thus found
        wherever it stands, and however long the text around it is.
        """
        lines = pc.split_pattern(texts, "\n")
        text_of_line = np.repeat(
            np.arange(len(texts)), pc.list_value_length(lines).to_numpy()
        )
        lines = lines.flatten()
        is_blank = pc.equal(pc.ascii_trim_whitespace(lines), "").to_numpy(
            zero_copy_only=False
        )
        is_comment = pc.match_substring_regex(lines, _COMMENT_PREFIX_PATTERN).to_numpy(
            zero_copy_only=False
        )
        words = split_normalized_words(lines)
        terms = _Terms(words.hashes())
        known = pc.index_in(terms.hashes, self._terms).fill_null(-1).to_numpy()

        line_spans, paragraphs, whole_texts = (
            runs(np.repeat(*runs(*alike))[words.owners])
            for alike in (
                [np.arange(len(lines))],
                [text_of_line, is_blank, is_comment],
                [text_of_line],
            )
        )
        paragraph_runs = self._paragraph_runs(
            terms, known, paragraphs, whole_texts, min_cosine
        )
        found = []
        for starts, lengths in chain(
            [line_spans, paragraphs, whole_texts], paragraph_runs
        ):
            passage, term, counts = terms.counted(starts, lengths)
            passage, template, cosine = self._cosines(
                passage, known[term], counts, min_cosine
            )
            start = starts[passage]
            stop = starts[passage] + lengths[passage]
            found.append(
                (
                    np.column_stack([text_of_line[words.owners[start]], start, stop]),
                    template,
                    cosine,
                )
            )
        return tuple(map(np.concatenate, zip(*found)))

    def lookalikes(self, template: int, min_cosine: float) -> np.ndarray:
        """For each template, whether a part of the given one's wording could match it."""
        is_shared = np.logical_or.reduceat(
            self._templates == template, self._first_posting
        ).repeat(self._n_postings)
        shares = np.sqrt(
            np.bincount(
                self._templates, self._weights**2 * is_shared, len(self.licenses)
            )
        )
        return np.round(shares, 9) >= min_cosine

    def _paragraph_runs(
        self,
        terms: "_Terms",
        known: np.ndarray,
        paragraphs: _Spans,
        texts: _Spans,
        min_cosine: float,
    ) -> Iterator[_Spans]:
        """Batches of the runs of two or more paragraphs that may match.

        The longest run from each paragraph has fewer words between its first and last paragraph than the longest
        template. It is shortened for as long as it holds enough of some template.
        """
        starts = paragraphs[0]
        stops = paragraphs[0] + paragraphs[1]
        text = np.searchsorted(texts[0], starts, "right") - 1
        first = np.flatnonzero(
            self._may_hold_match(terms, known, texts, min_cosine)[text]
        )
        last = (
            np.searchsorted(
                starts,
                np.minimum(stops + self._longest, (texts[0] + texts[1])[text])[first],
            )
            - 1
        )
        while (is_open := first < last).any():
            first, last = first[is_open], last[is_open]
            lengths, kept = stops[last] - starts[first], []
            for batch in np.split(
                np.arange(len(first)), runs(np.cumsum(lengths) // _BATCH_WORDS)[0][1:]
            ):
                batch = batch[
                    self._may_hold_match(
                        terms, known, (starts[first[batch]], lengths[batch]), min_cosine
                    )
                ]
                kept.append(batch)
                yield starts[first[batch]], lengths[batch]
            first = first[np.concatenate(kept)]
            last = last[np.concatenate(kept)] - 1

    def _may_hold_match(
        self, terms: "_Terms", known: np.ndarray, spans: _Spans, min_cosine: float
    ) -> np.ndarray:
        """Per span, whether a part may match: no cosine exceeds the share of a template's length in shared terms."""
        span, term, _ = terms.counted(*spans, only=known >= 0)
        n_postings = self._n_postings[known[term]]
        postings = concat_ranges(self._first_posting[known[term]], n_postings)
        pairs = pa.array(
            np.repeat(span, n_postings) * len(self.licenses) + self._templates[postings]
        )
        pairs = pairs.dictionary_encode()
        shares = np.sqrt(
            np.bincount(pairs.indices.to_numpy(), self._weights[postings] ** 2)
        )
        holders = pairs.dictionary.to_numpy()[np.round(shares, 9) >= min_cosine] // len(
            self.licenses
        )
        return np.bincount(holders, minlength=len(spans[0])) > 0

    def _cosines(
        self,
        passage: np.ndarray,
        term: np.ndarray,
        counts: np.ndarray,
        min_cosine: float,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        is_known = term >= 0
        weights = (1 + np.log(counts)) * np.where(is_known, self._idf[term], 1)
        squared_norms = np.bincount(passage, weights**2)
        # No cosine can exceed the share of a passage's length that lies in known terms.
        is_promising = (
            np.bincount(passage, weights**2 * is_known) >= min_cosine**2 * squared_norms
        )
        used = np.flatnonzero(is_known & is_promising[passage])
        n_postings = self._n_postings[term[used]]
        postings = concat_ranges(self._first_posting[term[used]], n_postings)
        used = np.repeat(used, n_postings)
        pairs, pair = np.unique(
            passage[used] * len(self.licenses) + self._templates[postings],
            return_inverse=True,
        )
        passage, template = np.divmod(pairs, len(self.licenses))
        products = np.bincount(pair, weights[used] * self._weights[postings])
        cosines = np.round(products / np.sqrt(squared_norms[passage]), 9)
        is_match = cosines >= min_cosine
        return passage[is_match], template[is_match], cosines[is_match]


class _Terms:
    """The distinct ``hashes`` of the words and adjacent pairs in a run of words, and where each occurs."""

    def __init__(self, words: np.ndarray) -> None:
        encoded = pa.array(
            np.concatenate([words, window_hashes(words, range(2))])
        ).dictionary_encode()
        self.hashes = encoded.dictionary
        self._words, self._pairs = np.split(encoded.indices.to_numpy(), [len(words)])

    def counted(
        self, starts: np.ndarray, lengths: np.ndarray, only: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For passages that may overlap, the sparse matrix of passage, term number and count; ``only`` masks terms."""
        places = concat_ranges(starts, lengths)
        passage = np.repeat(np.arange(len(starts)), lengths)
        pairs = np.flatnonzero(passage[1:] == passage[:-1])
        term = np.concatenate([self._words[places], self._pairs[places[pairs]]])
        cells = (
            np.concatenate([passage, passage[pairs]]) * max(len(self.hashes), 1) + term
        )
        cells, counts = value_counts(cells if only is None else cells[only[term]])
        return *np.divmod(cells, max(len(self.hashes), 1)), counts
