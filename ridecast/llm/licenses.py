"""Detect each file's licence from its own header, falling back to the nearest licence file up the directory tree."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    explode,
    expr,
    lit,
    make_valid_utf8,
    max_by,
    min_by,
    sequence,
    size,
    split,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from ridecast.functions.columns import evaluate_once
from ridecast.llm.frames import attach, materialize_with_stats, tidy
from ridecast.llm.ids import deduplicate_by_id
from ridecast.llm.license_index import TemplateIndex
from ridecast.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from ridecast.llm.text import iter_chunks, runs
from ridecast.sources.scratch import materialize

# SPDX value for a licence that is present but couldn't be identified.
UNRECOGNISED = "NOASSERTION"
# Matches LICENSE, LICENCE.md, COPYING.LESSER, LICENSE-MIT and similar, but not license.py.
_LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][\w-]+(\.\d+)*)?(\.(txt|md|rst|lesser))?$"
)
# Limits the size of the index sent to every task. The full SPDX list is about a third of this.
_MAX_TEMPLATE_CHARACTERS = 16_000_000


@tidy
def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_cosine: float = 0.75,
) -> DataFrame:
    """Detect the licence of each file (``doc_id``, ``repository``, ``path``, ``text``).

    The result has ``doc_id``, ``repository``, ``path``, ``license``, the ``cosine`` of the match, ``licenses``,
    ``declared_in`` (the id of the declaring file) and ``inherited``. The last five are null if no licence applies.
    ``licenses`` lists every distinct licence that is the top match for a passage of the declaring file, best first.

    A file's own best match takes precedence. A bare "all rights reserved" ranks below any licence, and ties are broken
    by template order. A file with no match inherits from the nearest enclosing directory that has a licence file,
    using the best-matching one and breaking ties by smallest id. A licence file that matches no template, even an
    empty one, declares ``NOASSERTION`` and blocks inheritance from higher directories. A file without a repository
    or a path neither inherits nor propagates a licence.
    """
    if (
        not 0
        < sum(len(text) for texts in templates.values() for text in texts)
        <= _MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"the templates must hold some text, and at most {_MAX_TEMPLATE_CHARACTERS} characters"
        )
    text = make_valid_utf8(coalesce("text", lit(""))).alias("text")
    files = deduplicate_by_id(
        files.select(col("doc_id").cast("bigint"), "repository", "path", text), "doc_id"
    )
    segments = array_remove(array_remove(split("path", r"[/\\]"), ""), ".")
    scanned_df = materialize(
        _match_licenses(files, TemplateIndex(templates), min_cosine)
        .select("*", evaluate_once(segments=segments))
        .withColumn(
            "directory", expr("slice(segments, 1, greatest(size(segments) - 1, 0))")
        )
        .withColumn(
            "declares", try_element_at("segments", lit(-1)).rlike(_LICENSE_FILE_PATTERN)
        )
        .withColumn("license", coalesce("license", when(col("declares"), UNRECOGNISED)))
        .withColumn("licenses", coalesce("licenses", array("license")))
        .drop("segments")
    )
    file_declaration = when(col("license").isNotNull(), _declaration_struct())
    return (
        attach(
            scanned_df,
            materialize_with_stats(_resolve_directory_licenses(scanned_df)),
            ["repository", "directory"],
        )
        .withColumn("finding", coalesce(file_declaration, "declaration"))
        .selectExpr(
            "doc_id",
            "repository",
            "path",
            "finding.*",
            "finding.declared_in <> doc_id AS inherited",
        )
    )


def _declaration_struct() -> Column:
    return struct("license", "cosine", "licenses", col("doc_id").alias("declared_in"))


def _match_licenses(
    files: DataFrame, index: TemplateIndex, min_cosine: float
) -> DataFrame:
    """Replace ``text`` with the ``license`` and ``cosine`` of its best match, if any, and all detected ``licenses``."""

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_similar_mask = cache(partial(index.lookalikes, min_cosine=min_cosine))
        for chunk in iter_chunks(batches):
            passages, template_ids, cosines = index.matches(chunk["text"], min_cosine)
            text_ids = passages[:, 0]
            names = index.licenses[template_ids]
            order = np.lexsort(
                (template_ids, -cosines, names == RIGHTS_RESERVED, text_ids)
            )
            top_matches = order[
                np.sort(np.unique(passages[order], axis=0, return_index=True)[1])
            ]
            best_indices = np.full(len(chunk), -1)
            licenses = [None] * len(chunk)
            for start, length in zip(*runs(text_ids[top_matches])):
                matches = top_matches[start : start + length]
                detected = index.licenses[
                    _drop_redundant_matches(
                        passages[matches], template_ids[matches], get_similar_mask
                    )
                ]
                best_indices[text_ids[matches[0]]], licenses[text_ids[matches[0]]] = (
                    matches[0],
                    list(dict.fromkeys(detected.tolist())),
                )
            best_indices = pa.array(best_indices, mask=best_indices < 0)
            labeled_batch = chunk.drop_columns("text").append_column(
                "license", pa.array(names, pa.string()).take(best_indices)
            )
            scored_batch = labeled_batch.append_column(
                "cosine", pa.array(cosines).take(best_indices)
            )
            yield scored_batch.append_column(
                "licenses", pa.array(licenses, pa.list_(pa.string()))
            )

    match_schema = "license string, cosine double, licenses array<string>"
    return files.mapInArrow(
        match_batches, f"{files.drop('text').schema.toDDL()}, {match_schema}"
    )


def _drop_redundant_matches(
    passages: np.ndarray,
    template_ids: np.ndarray,
    get_similar_mask: Callable[[int], np.ndarray],
) -> list[int]:
    """Return a text's matched template ids, dropping matches that overlap a better match to a similar template.

    The input is the top match of each passage, sorted best first. Licences share wording, so a paragraph of
    BSD-3-Clause, scored on its own, is closest to BSD-2-Clause.
    """
    spans = passages[:, 1:] - passages[:, 1].min()
    n_words, coverage = spans.max(), {}
    for (start, stop), template_id in zip(spans.tolist(), template_ids.tolist()):
        if not any(
            get_similar_mask(better_id)[template_id] and mask[start:stop].any()
            for better_id, mask in coverage.items()
        ):
            coverage.setdefault(template_id, np.zeros(n_words, bool))[start:stop] = True
    return list(coverage)


def _resolve_directory_licenses(scanned_df: DataFrame) -> DataFrame:
    """Return each directory's effective ``declaration``. Only distinct directories are exploded into ancestors."""
    declarations_df = (
        scanned_df.filter("declares")
        .groupBy("repository", col("directory").alias("ancestor"))
        .agg(
            min_by(
                _declaration_struct(), struct(-zeroifnull("cosine"), "doc_id")
            ).alias("declaration")
        )
    )
    ancestors_df = (
        scanned_df.select("repository", "directory")
        .dropna()
        .distinct()
        .withColumn("depth", explode(sequence(lit(0), size("directory"))))
        .withColumn("ancestor", F.slice("directory", 1, col("depth")))
    )
    return (
        attach(
            ancestors_df,
            materialize_with_stats(declarations_df),
            ["repository", "ancestor"],
            "inner",
        )
        .groupBy("repository", "directory")
        .agg(max_by("declaration", "depth").alias("declaration"))
    )
