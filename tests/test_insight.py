"""Tests for the error bounds of approximate aggregations and model quality on held-out data."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from fondsmith.plans.insight import estimates, suggestions
from fondsmith.plans.insight.topics import scope_note_topics
from fondsmith.sources.outputs import Run
from fondsmith.template import NOTE_TYPES
from tests.support.brute_force import get_nested, parse_json_object
from tests.support.rows import note, note_row
from tests.support.tables import assert_rows, collect_tuples


def is_count_within_tolerance(estimate, values):
    return abs(estimate - len(values)) <= max(2, 0.05 * len(values))


def parsed_notes(tables):
    """Yield the ID, parsed JSON and text of each note with non-null text."""
    for row in tables.rows("record_note"):
        parsed = parse_json_object(row["notes"])
        if (text := get_nested(parsed, "subnotes", 0, "content")) is not None:
            yield row["id"], parsed, text


def get_note_texts_by_type(tables):
    texts_by_type = defaultdict(list)
    for _, parsed, text in parsed_notes(tables):
        if parsed.get("type") is not None:
            texts_by_type[parsed["type"]].append(text)
    return texts_by_type


def get_dataset_split(row_id, label):
    return "unlabelled" if label is None else "train" if row_id % 5 else "test"


def test_approx_repository_profile(spark, tables):
    records = tables.rows("archival_object")
    result = collect_tuples(estimates.approx_repository_profile(spark, tables.folder))
    assert Counter(row[0] for row in result) == Counter(
        {None, *(r["repo_id"] for r in records)}
    )
    for repo_id, count, *distinct_counts in result:
        repo_records = [
            record for record in records if repo_id in (None, record["repo_id"])
        ]
        assert count == len(repo_records)
        for estimate, column in zip(
            distinct_counts, ("title", "parent_id", "component_id"), strict=True
        ):
            assert is_count_within_tolerance(
                estimate, {record[column] for record in repo_records} - {None}
            )


def test_approx_records_touched(spark, tables):
    changes_by_day = defaultdict(dict)
    for change in tables.rows("record_change"):
        changes_by_day[change["changed_at"].date()][change["change_id"]] = change["uri"]
    result = collect_tuples(estimates.approx_records_touched(spark, tables.folder))
    assert sorted(row[:2] for row in result) == sorted(
        (day, len(changes_by_day[day])) for day in changes_by_day
    )
    for day, _, daily_estimate, weekly_estimate in result:
        assert is_count_within_tolerance(
            daily_estimate, set(changes_by_day[day].values())
        )
        assert is_count_within_tolerance(
            weekly_estimate,
            {
                uri
                for n in range(7)
                for uri in changes_by_day[day - timedelta(n)].values()
            },
        )


def test_approx_note_lengths(spark, tables):
    texts_by_type = get_note_texts_by_type(tables)
    result = collect_tuples(estimates.approx_note_lengths(spark, tables.folder))
    assert sorted(row[0] for row in result) == sorted(texts_by_type)
    for note_type, count, max_length, long_note_count, *percentiles in result:
        lengths = sorted(map(len, texts_by_type[note_type]))
        assert (count, max_length) == (len(lengths), lengths[-1])
        assert long_note_count == sum(length > 1024 for length in lengths)
        for quantile, length in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert length in lengths
            assert bisect_right(lengths, length) / count >= quantile - 0.005
            assert bisect_left(lengths, length) / count <= quantile + 0.005


def assert_boilerplate_within_bounds(spark, tables):
    result = collect_tuples(estimates.approx_boilerplate_notes(spark, tables.folder))
    reported = {row[:2]: row[2:] for row in result}
    for note_type, texts in get_note_texts_by_type(tables).items():
        counts = Counter(filter(None, texts))
        total = counts.total()
        for text, count in counts.items():
            if stats := reported.pop((note_type, text), None):
                assert count >= 0.005 * total
                assert stats == (total, pytest.approx(count, abs=0.005 * total))
            else:
                assert count < 0.01 * total
    assert not reported


def test_approx_boilerplate_notes(spark, tables):
    assert_boilerplate_within_bounds(spark, tables)


def test_boilerplate_is_detected_when_cardinality_exceeds_sketch_capacity(
    spark, catalogue_of
):
    texts = ["just in"] * 400 + ["just out"] * 199 + [str(n) for n in range(39_401)]
    rows = [note_row(n, note("odd", text)) for n, text in enumerate(texts)]
    assert_boilerplate_within_bounds(spark, catalogue_of(record_note=rows))


def test_note_type_model_scores_eligible_notes(spark, tables):
    expected = (
        (note_id, get_dataset_split(note_id, parsed.get("type")), parsed.get("type"))
        for note_id, parsed, text in parsed_notes(tables)
        if text and parsed.get("type") in (None, *NOTE_TYPES)
    )
    result = suggestions.note_type_model(spark, tables.folder).filter(
        "confidence BETWEEN 0 AND 1"
    )
    assert_rows(result.select("note_id", "split", "known_type"), expected)


def test_restriction_type_model_scores_eligible_notes(spark, tables):
    expected = []
    for note_id, parsed, text in parsed_notes(tables):
        types = set(
            get_nested(parsed, "rights_restriction", "local_access_restriction_type")
            or []
        ) - {""}
        if text and parsed.get("type") == "accessrestrict" and len(types) < 2:
            label = min(types, default=None)
            expected.append((note_id, get_dataset_split(note_id, label), label))
    result = suggestions.restriction_type_model(spark, tables.folder)
    assert_rows(result.select("note_id", "split", "known_type"), expected)


@pytest.mark.parametrize(
    "model", [suggestions.note_type_model, suggestions.restriction_type_model]
)
def test_text_classifiers_beat_majority_baseline_on_held_out_notes(
    spark, sample, out, model
):
    rows = model(spark, sample.folder, output_dir=out, run_id="r1").collect()
    ((majority_class, _),) = Counter(
        r.known_type for r in rows if r.split == "train"
    ).most_common(1)
    held_out = [row for row in rows if row.split == "test"]
    accuracy = sum(row.predicted_type == row.known_type for row in held_out) / len(
        held_out
    )
    baseline = sum(row.known_type == majority_class for row in held_out) / len(held_out)
    assert accuracy > baseline + 0.3
    metrics = Run(spark, out, "r1").output("evaluation").read().first()
    assert (metrics.accuracy, metrics.baseline_accuracy) == pytest.approx(
        (accuracy, baseline)
    )


@pytest.mark.parametrize("training_label", [None, "arrangement"])
def test_held_out_labels_do_not_leak_into_training(spark, catalogue_of, training_label):
    notes = [
        note_row(1, note(training_label, "123")),
        note_row(5, note("processinfo", "imaged")),
    ]
    result = suggestions.note_type_model(spark, catalogue_of(record_note=notes).folder)
    assert_rows(result.select("predicted_type"), [(training_label,)] * 2)


def test_level_model_exceeds_auc_threshold_on_held_out_records(spark, sample, out):
    rows = suggestions.missing_level_model(
        spark, sample.folder, output_dir=out, run_id="r1"
    ).collect()
    levels = {
        row["id"]: row["level_term"]
        for row in sample.sql("levelled_records").to_pylist()
    }
    assert sorted(row[:3] for row in rows) == sorted(
        (
            record_id,
            get_dataset_split(record_id, level),
            level and "file" in level,
        )
        for record_id, level in levels.items()
    )
    positives, negatives = (
        sorted(
            row.file_probability
            for row in rows
            if row.split == "test" and row.is_file == label
        )
        for label in (True, False)
    )
    u_statistic = (
        sum(
            bisect_left(negatives, score) + bisect_right(negatives, score)
            for score in positives
        )
        / 2
    )
    auc = u_statistic / (len(positives) * len(negatives))
    assert auc > 0.8
    metrics = Run(spark, out, "r1").output("evaluation").read().first()
    assert metrics.area_under_roc == pytest.approx(auc)


def test_held_out_levels_do_not_leak_into_predictions(spark, tables, catalogue_of):
    def predict_probabilities(records):
        folder = catalogue_of(archival_object=records, enumeration_value=terms).folder
        result = suggestions.missing_level_model(spark, folder)
        return result.filter("file_probability BETWEEN 0 AND 1").drop(
            "split", "is_file"
        )

    terms = tables.rows("enumeration_value")
    records = tables.rows("archival_object")
    masked_records = [
        record | ({} if record["id"] % 5 else {"level_id": None}) for record in records
    ]
    expected = collect_tuples(predict_probabilities(records))
    assert len(expected) == len(records)
    assert_rows(predict_probabilities(masked_records), expected)


def test_topics_cover_every_record_and_are_deterministic(spark, tables):
    first_run = collect_tuples(scope_note_topics(spark, tables.folder))
    assert sorted(row[0] for row in first_run) == sorted(
        r["id"] for r in tables.rows("archival_object")
    )
    assert_rows(scope_note_topics(spark, tables.folder), first_run)


def test_topic_model_recovers_synthetic_topics(spark, catalogue_of):
    rng = random.Random(2)
    vocabularies = [
        "harbor ships docks tide cargo".split(),
        "choir hymns organ singers concert".split(),
        "orchard apples harvest cider grafting".split(),
    ]

    def make_text(record_id):
        return " and the ".join(rng.sample(vocabularies[record_id % 3], 3))

    records = [
        {"id": n, "repo_id": 12, "title": f"Floppy disk {n}: {make_text(n)}"}
        for n in range(60)
    ]
    records += [{"id": n, "repo_id": 12, "title": None} for n in range(60, 91)]
    notes = [
        note_row(n, note("scopecontent", make_text(n)), owner=n)
        for n in (*range(30, 90), 999)
    ]
    tables = catalogue_of(archival_object=records, record_note=notes)

    *rows_with_text, row_without_text = sorted(
        scope_note_topics(spark, tables.folder, topics=3).collect()
    )
    assert tuple(row_without_text) == (90, None, None, None)
    assert (
        len({(row.archival_object_id % 3, row.topic_id) for row in rows_with_text}) == 3
    )
    for row in rows_with_text:
        assert set(row.topic_terms.split(", ")) == set(
            vocabularies[row.archival_object_id % 3]
        )


def make_synthetic_word(number):
    return "q" + "".join("abcdefghij"[int(digit)] for digit in str(number))


def test_every_record_with_text_gets_a_topic_regardless_of_vocabulary_size(
    spark, catalogue_of
):
    records = [
        {"id": n, "repo_id": 12, "title": make_synthetic_word(n)} for n in range(4000)
    ]
    result = scope_note_topics(
        spark, catalogue_of(archival_object=records).folder, topics=5
    )
    assert result.filter("topic_id IS NOT NULL").count() == len(records)


def test_restriction_type_model_learns_hundreds_of_classes(spark, catalogue_of):
    def make_restriction_note(label):
        restriction = {"local_access_restriction_type": [label]}
        return note(
            "accessrestrict", f"closed by {label}", rights_restriction=restriction
        )

    notes = [
        note_row(n, make_restriction_note(make_synthetic_word(n // 5)))
        for n in range(1500)
    ]
    result = suggestions.restriction_type_model(
        spark, catalogue_of(record_note=notes).folder
    )
    assert result.filter("predicted_type = known_type").count() == len(notes)
