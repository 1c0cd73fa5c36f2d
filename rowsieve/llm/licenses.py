"""Detect each file's licence from its own notice or the nearest licence file up the folder tree.

Passages are compared with templates by the cosine similarity of sparse TF-IDF vectors over word
unigrams and bigrams. A few rare bigrams from each template serve as anchors. At each anchor match,
the passage aligned with the template is scored, so a notice is found at any position in a text of
any length, regardless of comment markers and line breaks. Document frequencies come from the
templates, so a file's result doesn't depend on the rest of the corpus.

Inheritance is resolved by joining each distinct folder's ancestors to folders with a licence file.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrow_udf,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    lit,
    max_by,
    min_by,
    regexp_count,
    sequence,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from rowsieve.llm.arrays import to_object_array, share
from rowsieve.llm.expressions import sanitize_text
from rowsieve.llm.license_templates import TEMPLATES, LicenseTemplate
from rowsieve.operators.skew import lookup_join
from rowsieve.sources.workspace import materialize

MIN_COSINE = 0.8
ANCHORS_PER_TEMPLATE = 4
UNRECOGNIZED = "NOASSERTION"
LICENSE_FILE_PATTERN = r"(?i)^(?:(?:un)?licen[cs]e|copying|copyright)(?:-[\w.-]+|\.(?:md|rst|txt|lesser))?$"

MATCH_TYPE = pa.struct({"license": pa.string(), "score": pa.float64()})


class LicenseMatcher:
    """Matches texts to templates using unit TF-IDF vectors and an inverted index of anchors."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        min_cosine: float = MIN_COSINE,
    ):
        self._templates = templates
        self._min_cosine = min_cosine
        tokenized = [_tokenize(template.text) for template in templates]
        doc_freq = Counter(term for words in tokenized for term in _count_terms(words))
        self._idf = {
            term: math.log(1 + len(tokenized) / n) for term, n in doc_freq.items()
        }
        self._unseen_idf = math.log(1 + len(tokenized))
        self._vectors = [self._vector(words) for words in tokenized]
        self._lengths = [len(words) for words in tokenized]
        self._anchors = defaultdict(list)
        for template_id, words in enumerate(tokenized):
            bigrams = [*enumerate(pairwise(words))]
            window_size = max(2, math.ceil(len(bigrams) / ANCHORS_PER_TEMPLATE))
            for start in range(0, len(bigrams), window_size):
                position, bigram = min(
                    bigrams[start : start + window_size],
                    key=lambda entry: (doc_freq[entry[1]], -min(map(len, entry[1]))),
                )
                self._anchors[bigram].append((template_id, position))
        pattern = "|".join("[^a-z0-9]+".join(bigram) for bigram in self._anchors)
        self._any_anchor = pattern.replace("licens", "licen[cs]")

    def match(self, text: str) -> tuple[str | None, float | None]:
        """Return the licence whose template best matches a passage, and the cosine similarity.

        Any licence takes precedence over a reservation of rights. Ties go to the longer template.
        """
        words = _tokenize(text)
        alignments = {
            (template_id, max(0, position - offset))
            for position, bigram in enumerate(pairwise(words))
            for template_id, offset in self._anchors.get(bigram, ())
        }
        candidates = []
        for template_id, start in alignments:
            template = self._templates[template_id]
            length = self._lengths[template_id]
            passage_vec, template_vec = (
                self._vector(words[start : start + length]),
                self._vectors[template_id],
            )
            cosine = round(
                sum(
                    weight * template_vec.get(term, 0)
                    for term, weight in passage_vec.items()
                ),
                6,
            )
            if cosine >= self._min_cosine:
                candidates.append((template.grants, cosine, length, template.license))
        _, cosine, _, license_id = max(candidates, default=(None,) * 4)
        return license_id, cosine

    def match_all(self, texts: pa.Array) -> pa.Array:
        """Apply ``match`` to a batch, using one regex pass to skip texts without an anchor."""
        has_anchor = to_object_array(
            pc.match_substring_regex(texts, self._any_anchor, ignore_case=True)
        )
        matches = (
            self.match(texts[i].as_py()) if hit else None
            for i, hit in enumerate(has_anchor)
        )
        return pa.array(matches, MATCH_TYPE)

    def _vector(self, words: Sequence[str]) -> dict:
        weights = {
            term: (1 + math.log(n)) * self._idf.get(term, self._unseen_idf)
            for term, n in _count_terms(words).items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}


def scan_licenses(files: DataFrame, matcher: LicenseMatcher | None = None) -> DataFrame:
    """Return ``doc_id``, ``path``, ``license``, ``score``, ``origin`` and ``license_path`` per row.

    ``path`` is split on "/", and empty segments are ignored. ``origin`` is "own", "inherited" or
    "none". A licence file that matches no template yields ``NOASSERTION``, which overrides licences
    in ancestor folders. If a folder has several licence files, the best match is used, with ties
    broken by path order.

    A null or empty text has no notice, and a null path inherits nothing. Duplicate rows are
    preserved. Other columns are ignored. Texts aren't shuffled.
    """
    shared_matcher = share(files.sparkSession, matcher or LicenseMatcher())

    @arrow_udf("license string, score double")
    def match_licenses(batch: pa.Array) -> pa.Array:
        return shared_matcher.value.match_all(batch)

    path_parts = array_remove(split("path", "/"), "")
    folder_parts = F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0)))
    matched = files.select(
        "doc_id",
        "path",
        array_join(folder_parts, "/").alias("folder"),
        try_element_at(path_parts, lit(-1))
        .rlike(LICENSE_FILE_PATTERN)
        .alias("governs"),
        match_licenses(sanitize_text()).alias("found"),
    )
    license_id = coalesce("found.license", when(col("governs"), UNRECOGNIZED))
    notice = struct(
        license_id.alias("license"), "found.score", col("path").alias("license_path")
    )
    own_notice = when(license_id.isNotNull(), notice).alias("own")
    scanned = materialize(
        matched.select("doc_id", "path", "folder", "governs", own_notice), "licenses"
    )

    folder_licenses = materialize(_nearest_license_files(scanned), "license-folders")
    effective_notice = coalesce("own", "inherited")
    origin = when(isnotnull("own"), "own").when(isnotnull("inherited"), "inherited")
    return lookup_join(scanned, folder_licenses, ["folder"]).select(
        "doc_id",
        "path",
        effective_notice["license"].alias("license"),
        effective_notice["score"].alias("score"),
        origin.otherwise("none").alias("origin"),
        effective_notice["license_path"].alias("license_path"),
    )


def _nearest_license_files(scanned: DataFrame) -> DataFrame:
    """For each folder, return the notice of the nearest licence file in it or its ancestors."""
    sort_key = struct(-coalesce("own.score", lit(0.0)), "path", "own.license")
    licenses_by_folder = scanned.filter("governs").groupBy(
        col("folder").alias("ancestor")
    )
    notices = licenses_by_folder.agg(min_by("own", sort_key).alias("notice"))
    folders = scanned.select("folder").distinct()
    ancestors = folders.withColumn("ancestor", explode(_ancestor_paths(col("folder"))))
    candidates = lookup_join(ancestors, notices, ["ancestor"]).filter(
        "notice IS NOT NULL"
    )
    nearest_notice = max_by("notice", F.length("ancestor"))
    return candidates.groupBy("folder").agg(nearest_notice.alias("inherited"))


def _ancestor_paths(folder: Column) -> Column:
    """Return every path from the root (an empty string) down to ``folder``, inclusive."""
    depths = sequence(lit(0), regexp_count(folder, lit("[^/]+")))
    return transform(
        depths, lambda depth: call_function("substring_index", folder, lit("/"), depth)
    )


def _tokenize(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower().replace("licenc", "licens"))


def _count_terms(words: Sequence[str]) -> Counter:
    return Counter([*words, *pairwise(words)])
