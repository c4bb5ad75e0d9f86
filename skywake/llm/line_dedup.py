"""Remove exact and near-duplicate lines using a deletion-neighbourhood join.

Two lines within k edits of each other become equal once at most k characters are deleted from
each. Each line therefore emits its deletion variants as hashed join keys, and the resulting
candidate pairs are verified by edit distance. Four optimisations keep this linear without losing
any matches:

* Exact duplicates are removed first by fingerprint, so only distinct lines are compared.
* A single edit changes only one segment of a line. A line emits the variants of a segment only if
  another line has the same *affixes*, that is, the same prefix and suffix around that segment.
* A single edit cannot affect both ends of a line with many words. The affixes of such a line are
  hashed only if another line starts or ends with the same words.
* Lines that produce a variant by deleting at the same positions are equally close to any other
  line, so the earliest one represents them all in the join.

Lines that differ by one word are found the same way, using words instead of characters.

Segments are stored in the ``stretches`` column and affix hashes in the ``frames`` column.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    array_prepend,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    explode_outer,
    flatten,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    left,
    levenshtein,
    lit,
    octet_length,
    overlay,
    posexplode,
    regexp_replace,
    replace,
    right,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from skywake.functions.binding import let
from skywake.functions.clock import truncating_divide
from skywake.llm.corpus import (
    prevent_broadcast,
    deduplicate_by_id,
    make_temp_column_name,
    with_struct_fields,
)
from skywake.llm.expressions import text_or_empty
from skywake.operators.ranking import first_per_group
from skywake.operators.skew import (
    with_window_aggregates,
    salted_join,
    with_group_aggregates,
)
from skywake.sources.workspace import Materializer, scratch_tables, settled

_PLACE = ["doc_id", "line_no"]
# Segment counts for lines with fewer than 1,600 characters or words.
_USUAL_STRETCH_COUNTS = (2, 3, 4)
# Large enough that unrelated lines rarely share a prefix or suffix. Does not affect results.
_END_WORDS = 8
_WHITE_SPACE = " \t\v\f\r"


def remove_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, shared_words: int | None = None
) -> DataFrame:
    """Remove lines from ``text`` that are within ``max_edits`` of an earlier line.

    Lines are split on line feeds, ordered by ``doc_id`` and then by position, and compared by
    Levenshtein distance after trimming whitespace. An earlier line counts as a match even if it
    is itself removed. Blank lines are kept and not counted. Adds ``n_lines`` and the removal
    counts ``n_exact_duplicates`` and ``n_near_duplicates``.

    A line of n characters has about n ** max_edits variants, and affix filtering only applies to a
    single edit, so values above 1 are intended for tables of short lines such as titles.

    If ``shared_words`` is set, a line is also removed when it differs from an earlier one by at
    most one word substitution, insertion or deletion and at least that many words are unchanged.
    Words are split on any run of ASCII whitespace. The minimum avoids matching short lines, where
    a single word carries much of the meaning.

    Null text stays null and has no lines. Rows with a null id are dropped, and rows with the same
    id are deduplicated, keeping the greatest text.
    """
    if max_edits < 0:
        raise ValueError(f"max_edits must not be negative: {max_edits}")
    if shared_words is not None and shared_words < 1:
        raise ValueError(f"shared_words must be positive: {shared_words}")
    docs = deduplicate_by_id(docs)
    with scratch_tables(docs.sparkSession) as materialize:
        first_occurrences = materialize(
            _find_first_occurrences(docs, shared_words, coarse=True)
        )
        if max_edits > 1:
            candidates = materialize(
                _segment_all_lines(docs, first_occurrences, max_edits, shared_words)
            )
        else:
            candidates = materialize(
                _segment_candidate_lines(
                    docs, first_occurrences, shared_words, materialize
                )
            )
        near_duplicates = _find_char_near_duplicates(
            _filter_by_segment_type(candidates, in_words=False), max_edits, materialize
        )
        if shared_words:
            word_duplicates = _find_word_near_duplicates(
                _filter_by_segment_type(candidates, in_words=True), materialize
            )
            near_duplicates = materialize(
                near_duplicates.unionByName(word_duplicates)
            ).distinct()
        lines = first_occurrences.join(
            prevent_broadcast(near_duplicates.withColumn("near", lit(True))),
            _PLACE,
            "left",
        )
        kept_line_numbers = collect_list(when(isnull("near"), col("line_no"))).alias(
            "kept"
        )
        summary = struct(kept_line_numbers, F.count("near").alias("n_near"))
        summary_col = make_temp_column_name(docs)
        summaries = settled(lines.groupBy("doc_id").agg(summary.alias(summary_col)))
    rebuilt = let(
        split(text_or_empty(), "\n"),
        lambda doc_lines: _rebuild_document(doc_lines, col(summary_col)),
    )
    return with_struct_fields(
        docs.join(prevent_broadcast(summaries), "doc_id", "left"), rebuilt
    ).drop(summary_col)


def _trim_line(line: Column) -> Column:
    """Trim surrounding whitespace. Most lines have none and skip the trim's full scan."""
    needs_trim = reduce(
        operator.or_, (line.startswith(c) | line.endswith(c) for c in _WHITE_SPACE)
    )
    return when(needs_trim, btrim(line, lit(_WHITE_SPACE))).otherwise(line)


def _split_words(trimmed_line: Column) -> Column:
    return split(trimmed_line, r"\s+")


def _explode_lines(docs: DataFrame) -> DataFrame:
    exploded = docs.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return exploded.withColumn("line", _trim_line(col("line"))).filter(
        col("line") != ""
    )


def _normalise_whitespace(trimmed_line: Column, part: Column) -> Column:
    """Collapse whitespace runs to single spaces, unless ``part`` is already single-spaced."""
    has_irregular_spacing = reduce(
        operator.or_, map(part.contains, ["  ", *"\t\v\f\r"])
    )
    return when(
        has_irregular_spacing, regexp_replace(trimmed_line, r"\s+", " ")
    ).otherwise(trimmed_line)


def _prefix_and_suffix_words(
    normalised_line: Column, head: Column, tail: Column
) -> list[Column]:
    """Return the first ``head`` words and the last ``tail`` words of a single-spaced line."""
    return [
        call_function("substring_index", normalised_line, lit(" "), n)
        for n in (head, -tail)
    ]


def _find_first_occurrences(
    docs: DataFrame, shared_words: int | None, coarse: bool = False
) -> DataFrame:
    """Return each distinct line's first position and full or coarse affix hashes.

    No text is shuffled.
    """
    with_affixes = (_with_coarse_affix_hashes if coarse else _with_affix_hashes)(
        _explode_lines(docs), shared_words
    )
    fingerprints = with_affixes.select(
        *_PLACE,
        xxhash64("line").alias("low"),
        xxhash64(lit(1), "line").alias("high"),
        "frames",
    )
    return first_per_group(fingerprints, ["low", "high"], _PLACE).select(
        *_PLACE, "frames"
    )


def _with_affix_hashes(
    lines: DataFrame, shared_words: int | None, column: str = "line"
) -> DataFrame:
    """Add ``frames``, the affix hashes of every segment of the line in ``column``.

    The order matches :func:`_build_segments`. Spark has to interpret that function's lambdas, so
    it is reserved for the few lines that share an affix hash.
    """
    line, length, normalised, n_words = map(
        col, [column, "length", "spaced", "n_words"]
    )
    with_lengths = lines.withColumn("length", F.length(line))
    affix_hashes = [
        _frame_hashes(line, length + (1 - deletions), in_words=False)
        for deletions in (1, 0)
    ]
    if shared_words is not None:
        n_spaces = octet_length(normalised) - octet_length(
            replace(normalised, lit(" "))
        )
        with_lengths = with_lengths.withColumn(
            "spaced", _normalise_whitespace(line, part=line)
        )
        with_lengths = with_lengths.withColumn("n_words", n_spaces + 1)
        for deletions in (1, 0):
            word_affix_hashes = _frame_hashes(
                normalised, n_words + (1 - deletions), in_words=True
            )
            affix_hashes.append(
                when(n_words - deletions >= shared_words, word_affix_hashes).otherwise(
                    array()
                )
            )
    return with_lengths.select(*lines.columns, concat(*affix_hashes).alias("frames"))


def _with_coarse_affix_hashes(lines: DataFrame, shared_words: int | None) -> DataFrame:
    """Add ``frames``: hashes of the first and last words, plus all affix hashes for short lines.

    An edit affects at most two adjacent words, so near-duplicate lines share a prefix, share a
    suffix, or are both short, with no words between prefix and suffix. Spacing is checked one word
    further in so that a whitespace run in the middle is not mistaken for a word.
    """
    line, normalised, prefix, suffix = map(col, ["line", "even", "start", "end"])
    n = lit(_END_WORDS)
    boundary_words = concat_ws(" ", *_prefix_and_suffix_words(line, n + 1, n + 1))
    with_affixes = lines.withColumn(
        "even", _normalise_whitespace(line, part=boundary_words)
    )
    with_affixes = with_affixes.withColumns(
        dict(zip(["start", "end"], _prefix_and_suffix_words(normalised, n, n)))
    )
    is_short = octet_length(normalised) <= octet_length(prefix) + 1 + octet_length(
        suffix
    )
    hashed = _with_affix_hashes(
        with_affixes.withColumn("short", when(is_short, line)), shared_words, "short"
    )
    coarse_hashes = array(xxhash64(lit("start"), prefix), xxhash64(lit("end"), suffix))
    affix_hashes = when(isnull("short"), coarse_hashes).otherwise(
        concat(coarse_hashes, "frames")
    )
    return hashed.select(*lines.columns, affix_hashes.alias("frames"))


def _segment_count(longer: Column) -> Column:
    return greatest(floor(sqrt(longer) / 8), lit(2))


def _affix_lengths(
    index: Column, count: Column, longer: Column
) -> tuple[Column, Column]:
    """Return the number of characters or words before and after a segment."""
    head, end = (
        truncating_divide((index + offset) * longer, count).cast("int")
        for offset in (0, 1)
    )
    return head, longer - end


def _frame_hashes(line: Column, longer: Column, in_words: bool) -> Column:
    """Return the affix hash of each segment. Words must be single-spaced.

    Common segment counts are unrolled so that Spark can use code generation for the hashing.
    """

    def hash_affixes(index: Column, count: Column) -> Column:
        head, tail = _affix_lengths(index, count, longer)
        if in_words:
            affixes = _prefix_and_suffix_words(line, head, tail)
        else:
            affixes = left(line, head), right(line, tail)
        return xxhash64(lit(in_words), longer, index, *affixes)

    count, unrolled = _segment_count(longer), F
    for n in _USUAL_STRETCH_COUNTS:
        unrolled = unrolled.when(
            count == n, array(*(hash_affixes(lit(i), lit(n)) for i in range(n)))
        )
    indices = sequence(lit(0).cast("long"), count - 1)
    return unrolled.otherwise(
        transform(indices, lambda index: hash_affixes(index, count))
    )


def _extract_affixes(line: Column, head: Column, tail: Column) -> Column:
    return struct(left(line, head), right(line, tail))


def _extract_segment(line: Column) -> Column:
    return line.substr(col("head") + 1, F.length(line) - col("head") - col("tail"))


def _build_segment_bounds(
    tokens: Column, length: Column, deletions: int, in_words: bool
) -> Column:
    """Build the segments for a line of ``length`` characters or words and 0 or 1 ``deletions``."""
    longer = length + (1 - deletions)
    count = _segment_count(longer)

    def build_segment(index: Column) -> Column:
        head, tail = _affix_lengths(index, count, longer)
        if in_words:
            affixes = struct(
                F.slice(tokens, 1, head), F.slice(tokens, length - tail + 1, tail)
            )
        else:
            affixes = _extract_affixes(tokens, head, tail)
        return struct(
            xxhash64(lit(in_words), longer, index, affixes).alias("frame"),
            head.alias("head"),
            tail.alias("tail"),
            lit(deletions).alias("deletions"),
            lit(in_words).alias("in_words"),
        )

    return transform(sequence(lit(0).cast("long"), count - 1), build_segment)


def _build_segments(line: Column, shared_words: int | None) -> Column:
    """Split a line into segments that may contain a single edit, each with its affix hash.

    Boundaries are based on the longer line of a pair. Each line is segmented twice: as the longer
    line, which allows one character or word deletion, and as the shorter line, which allows none.
    Long lines get more segments so that variant generation does not take quadratic time.
    """

    def build_char_segments(length: Column) -> Column:
        return concat(
            *(
                _build_segment_bounds(line, length, deletions, in_words=False)
                for deletions in (1, 0)
            )
        )

    return _append_word_segments(
        let(F.length(line), build_char_segments), line, shared_words
    )


def _append_word_segments(
    segments: Column, line: Column, shared_words: int | None
) -> Column:
    """Append the word-level segments whose variants retain at least ``shared_words`` words."""
    if shared_words is None:
        return segments

    def build_word_segments(words: Column) -> Column:
        n = size(words)
        segment_arrays = (
            when(
                n - deletions >= shared_words,
                _build_segment_bounds(words, n, deletions, in_words=True),
            )
            for deletions in (1, 0)
        )
        return flatten(F.filter(array(*segment_arrays), lambda x: x.isNotNull()))

    return concat(segments, let(_split_words(line), build_word_segments))


def _find_shared_affixes(lines: DataFrame) -> DataFrame:
    """Return the line position and array index (``number``) of each non-unique affix hash."""
    affix_hashes = lines.select(*_PLACE, posexplode("frames").alias("number", "frame"))
    with_counts = with_group_aggregates(
        affix_hashes, ["frame"], {"count": F.count("*")}
    )
    return with_counts.filter("count > 1").select(*_PLACE, "number")


def _get_lines_at_positions(docs: DataFrame, positions: DataFrame) -> DataFrame:
    """Look up the trimmed ``line`` at each distinct position."""
    line_numbers = positions.groupBy("doc_id").agg(
        collect_set("line_no").alias("wanted")
    )

    def select_lines(lines: Column) -> Column:
        return transform(
            "wanted", lambda n: struct(n.alias("line_no"), lines[n].alias("line"))
        )

    selected = inline(let(split("text", "\n"), select_lines))
    lines = (
        docs.select("doc_id", "text")
        .join(prevent_broadcast(line_numbers), "doc_id")
        .select("doc_id", selected)
    )
    return lines.withColumn("line", _trim_line(col("line")))


def _segment_candidate_lines(
    docs: DataFrame,
    first_occurrences: DataFrame,
    shared_words: int | None,
    materialize: Materializer,
) -> DataFrame:
    """Return the distinct lines that share an affix hash, with the corresponding segments.

    Only lines that share a coarse affix hash in ``first_occurrences`` are considered.
    """
    candidates = materialize(
        _with_affix_hashes(
            _get_lines_at_positions(docs, _find_shared_affixes(first_occurrences)),
            shared_words,
        )
    )
    shared_indices = (
        _find_shared_affixes(candidates)
        .groupBy(*_PLACE)
        .agg(collect_list("number").alias("numbers"))
    )
    lines = candidates.join(prevent_broadcast(shared_indices), _PLACE)
    segments = _build_segments(col("line"), shared_words)
    candidate_segments = let(segments, lambda s: transform("numbers", lambda n: s[n]))
    return lines.select(*_PLACE, "line", candidate_segments.alias("stretches"))


def _segment_all_lines(
    docs: DataFrame,
    first_occurrences: DataFrame,
    max_edits: int,
    shared_words: int | None,
) -> DataFrame:
    """Return every distinct line with one full-line character segment and all its word segments."""
    fields = {
        "frame": 0,
        "head": 0,
        "tail": 0,
        "deletions": max_edits,
        "in_words": False,
    }
    full_line_segment = struct(
        *(lit(value).alias(name) for name, value in fields.items())
    )
    distinct_lines = _explode_lines(docs).join(
        prevent_broadcast(first_occurrences), _PLACE, "left_semi"
    )
    segments = _append_word_segments(
        array(full_line_segment), col("line"), shared_words
    )
    return distinct_lines.withColumn("stretches", segments)


def _filter_by_segment_type(lines: DataFrame, in_words: bool) -> DataFrame:
    """Keep only word segments or only character segments, dropping lines that have none."""
    segments = F.filter("stretches", lambda segment: segment["in_words"] == in_words)
    return lines.withColumn("stretches", segments).filter(size("stretches") > 0)


def _generate_deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Hash every deletion ``variant`` of each segment and record its deletions in ``gaps``.

    A gap is encoded as its position in the variant times ``max_edits``, plus the number of gaps
    already at that position. The edit distance between two lines with the same variant is then
    at most the size of the union of their gaps.
    """
    variants = lines.select(*_PLACE, "line", inline("stretches")).select(
        *_PLACE,
        "frame",
        "head",
        "tail",
        "deletions",
        _extract_segment(col("line")).alias("rest"),
        array().cast("array<int>").alias("gaps"),
    )
    remaining = col("rest")
    gaps = col("gaps")
    delete_pos = col("at")
    for n_deleted in range(max_edits):
        last_gap = try_element_at(gaps, lit(-1))
        start_pos = coalesce(truncating_divide(last_gap, max_edits).cast("int"), lit(1))
        can_delete = (
            (size(gaps) == n_deleted)
            & (col("deletions") > n_deleted)
            & (start_pos <= F.length(remaining))
        )
        delete_positions = when(
            can_delete, array_prepend(sequence(start_pos, F.length(remaining)), 0)
        )
        variants = variants.withColumn("at", explode_outer(delete_positions))
        gap = greatest(delete_pos * max_edits, last_gap + 1)
        updated_columns = {
            "rest": when(
                delete_pos > 0, overlay(remaining, lit(""), delete_pos, 1)
            ).otherwise(remaining),
            "gaps": when(delete_pos > 0, array_append(gaps, gap)).otherwise(gaps),
        }
        variants = variants.withColumns(updated_columns).drop("at")
    variant_hash = xxhash64("frame", remaining).alias("variant")
    return variants.select(variant_hash, "gaps", "head", "tail", *_PLACE)


def _power_set(values: Column) -> Column:
    def extend_subsets(subsets: Column, value: Column) -> Column:
        return concat(
            subsets, transform(subsets, lambda subset: array_append(subset, value))
        )

    return aggregate(values, array(array()).cast("array<array<int>>"), extend_subsets)


def _find_candidate_pairs(variants: DataFrame, max_edits: int) -> DataFrame:
    """Self-join variants to pair lines with an ``earlier`` line and a segment covering the edits.

    Every deletion within a run of one character gives the same variant, so joining on the variant
    alone would pair them all. The join key therefore includes the gaps two lines have in
    ``common``. Per key, a line is paired only with the earliest line for each number of additional
    gaps (``further``).
    """
    position = struct(*_PLACE)
    join_keys = ["variant", "common"]
    keyed = variants.withColumn("common", explode(_power_set(col("gaps"))))
    n_extra_gaps = (size("gaps") - size("common")).alias("further")
    earliest = keyed.groupBy(*join_keys, n_extra_gaps).agg(
        F.min(position).alias("earlier")
    )
    return (
        keyed.join(prevent_broadcast(earliest), join_keys)
        .filter(
            (col("earlier") < position) & (size("gaps") + col("further") <= max_edits)
        )
        .groupBy(*_PLACE, "earlier")
        .agg(F.min("head").alias("head"), F.max("tail").alias("tail"))
    )


def _with_line_texts(candidates: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each candidate's text as ``line`` and the earlier line's text as ``original``."""
    originals = lines.select(
        struct(*_PLACE).alias("earlier"), col("line").alias("original")
    )
    return salted_join(candidates, prevent_broadcast(originals), ["earlier"]).join(
        prevent_broadcast(lines), _PLACE
    )


def _find_char_near_duplicates(
    lines: DataFrame, max_edits: int, materialize: Materializer
) -> DataFrame:
    """Return the positions of lines within ``max_edits`` character edits of an earlier line.

    The lines are distinct, so the number that can share a variant is bounded by the alphabet size,
    regardless of the corpus size.
    """
    with_counts = with_window_aggregates(
        _generate_deletion_variants(lines, max_edits),
        ["variant"],
        {"count": F.count("*")},
    )
    candidates = materialize(
        _find_candidate_pairs(materialize(with_counts.filter("count > 1")), max_edits)
    )
    pairs = _with_line_texts(candidates, lines)
    # Spark's Levenshtein takes quadratic time even with a threshold, so compare only the segments.
    line_pair = col("line"), col("original")
    line_affixes, original_affixes = (
        _extract_affixes(line, col("head"), col("tail")) for line in line_pair
    )
    distance = levenshtein(*map(_extract_segment, line_pair), max_edits)
    return (
        pairs.filter((line_affixes == original_affixes) & (distance >= 0))
        .select(*_PLACE)
        .distinct()
    )


def _generate_word_variants(lines: DataFrame) -> DataFrame:
    """Hash every single-gap ``variant`` of each word segment.

    The gap replaces a word in the longer line of a pair and falls between words in the shorter
    one. Its position is part of the hash, so all lines sharing a variant are within one word edit.
    """
    head, tail, deletions, word_hashes, gap = map(
        col, ["head", "tail", "deletions", "inside", "gap"]
    )

    def hash_segment_words(words: Column) -> Column:
        segment = F.slice(words, head + 1, size(words) - head - tail)
        return transform(segment, lambda word: xxhash64(word))

    segments = lines.select(*_PLACE, "line", inline("stretches"))
    segments = segments.withColumn(
        "inside", let(_split_words(col("line")), hash_segment_words)
    )
    with_gaps = segments.withColumn(
        "gap", explode(sequence(lit(0), size(word_hashes) - deletions))
    )
    before = F.slice(word_hashes, 1, gap)
    after = F.slice(word_hashes, gap + deletions + 1, size(word_hashes))
    return with_gaps.select(
        xxhash64("frame", gap, before, after).alias("variant"), *_PLACE
    )


def _is_within_one_word_edit(one: Column, other: Column) -> Column:
    """Check whether two arrays are at most one edit apart, i.e. equal after the first mismatch."""
    first_mismatch = array_position(
        zip_with(one, other, lambda a, b: a.eqNullSafe(b)), False
    )
    max_length = greatest(size(one), size(other))

    def slice_after_edit(words: Column, pos: Column) -> Column:
        return F.slice(words, pos + (size(words) == max_length).cast("int"), max_length)

    return let(
        first_mismatch.cast("int"),
        lambda pos: slice_after_edit(one, pos) == slice_after_edit(other, pos),
    )


def _find_word_near_duplicates(
    lines: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return the positions of lines within one word edit of an earlier line. Positions may repeat.

    Any number of lines can share a variant, as in templated text, so hot keys are split.
    """
    position = struct(*_PLACE)
    variants = materialize(_generate_word_variants(lines))
    with_earliest = with_group_aggregates(
        variants, ["variant"], {"earlier": F.min(position)}
    )
    candidates = materialize(
        with_earliest.filter(col("earlier") < position)
        .select(*_PLACE, "earlier")
        .distinct()
    )
    word_arrays = array(_split_words(col("line")), _split_words(col("original")))
    is_near_duplicate = let(
        word_arrays, lambda words: _is_within_one_word_edit(words[0], words[1])
    )
    return _with_line_texts(candidates, lines).filter(is_near_duplicate).select(*_PLACE)


def _rebuild_document(lines: Column, summary: Column) -> Column:
    """Return a document's deduplicated text and line counts.

    A null ``summary`` means that none of its lines is a first occurrence.
    """
    blank_index_or_null = transform(
        lines, lambda line, i: when(_trim_line(line) == "", i)
    )
    kept_line_numbers = coalesce(summary["kept"], array())
    n_near = coalesce(summary["n_near"], lit(0))

    def build_result(blank_line_numbers: Column) -> Column:
        output_lines = transform(
            sort_array(concat(kept_line_numbers, blank_line_numbers)),
            lambda i: lines[i],
        )
        n_lines = (size(lines) - size(blank_line_numbers)).cast("long")
        return struct(
            when(isnotnull("text"), array_join(output_lines, "\n")).alias("text"),
            n_lines.alias("n_lines"),
            (n_lines - size(kept_line_numbers) - n_near).alias("n_exact_duplicates"),
            n_near.alias("n_near_duplicates"),
        )

    return let(array_compact(blank_index_or_null), build_result)
