"""Test spelling standardization on synthetic typos and the sample data."""

from collections import Counter, defaultdict

from rosterworks.operators.cleaning import clean_labels
from rosterworks.quality.profiles import column_profile
from rosterworks.quality.queries import harmonized_jobs, job_title_harmonization
from rosterworks.quality.spellings import apply_spellings, build_spelling_map
from rosterworks.schema import POSITION, RAW_ROSTER_SCHEMA
from rosterworks.sources.inputs import read_roster
from tests.support import frame, record, collect_sorted_rows, write_data_dir

LONG_TITLE = "Deputy of the " * 5_000

# Synthetic label -> (record count, expected standard label, expected match type).
SPELLINGS = {
    "Line Assembler": (90, "Line Assembler", "standard"),
    "LINE  ASSEMBLER.": (4, "Line Assembler", "variant"),
    "Line Assembler\u00a0": (1, "Line Assembler", "variant"),
    "Lin Assembler": (9, "Line Assembler", "typo"),
    "Lin Asembler": (1, "Line Assembler", "typo"),
    "Line Assembelr": (1, "Line Assembler", "typo"),
    "Line Assemblor": (1, "Line Assembler", "typo"),
    "Modéliste": (9, "Modéliste", "standard"),
    "MODÉLISTE": (1, "Modéliste", "variant"),
    "Modeliste": (1, "Modéliste", "typo"),
    "Welder Grade 2": (40, "Welder Grade 2", "standard"),
    "Welder Grade 3": (1, "Welder Grade 3", "standard"),
    "Technician I": (40, "Technician I", "standard"),
    "Technician II": (1, "Technician II", "standard"),
    "Operator A": (40, "Operator A", "standard"),
    "Operator B": (1, "Operator B", "standard"),
    "Order Picker": (900, "Order Picker", "standard"),
    "Order Packer": (300, "Order Packer", "standard"),
    "Order Pcker": (20, "Order Picker", "typo"),
    "Banker": (600, "Banker", "standard"),
    "Baker": (200, "Baker", "standard"),
    "Fitter": (40, "Fitter", "standard"),
    "Sitter": (30, "Sitter", "standard"),
    "CEO": (9, "CEO", "standard"),
    "CFO": (1, "CFO", "standard"),
    ".": (1, ".", "standard"),
    LONG_TITLE + "desk": (3, LONG_TITLE + "desk", "standard"),
    LONG_TITLE + "dsk": (1, LONG_TITLE + "desk", "typo"),
    LONG_TITLE + "yard": (1, LONG_TITLE + "yard", "standard"),
}


def test_corrects_typos_but_preserves_grades_and_frequent_similar_titles(spark):
    labels = [label for label, (count, _, _) in SPELLINGS.items() for _ in range(count)]
    positions_df = frame(
        spark, [(label,) for label in [*labels, None, "", "Unknown"]], "position string"
    )
    spellings_df = build_spelling_map(positions_df, [POSITION])
    assert {
        row[0]: row[1:] for row in collect_sorted_rows(spellings_df.drop("dimension"))
    } == SPELLINGS

    harmonized_df = apply_spellings(positions_df, spellings_df, [POSITION])
    expected = Counter(
        [*(SPELLINGS[label][1] for label in labels), None, "", "Unknown"]
    )
    assert Counter(row.position for row in harmonized_df.collect()) == expected


def test_empty_table_profile_includes_every_column(spark):
    expected = [
        (name, 0, 0, 0, 0, None, None, 0) for name in sorted(RAW_ROSTER_SCHEMA.names)
    ]
    assert collect_sorted_rows(column_profile(frame(spark, []))) == expected


def test_titles_and_departments_are_harmonized_independently(spark, tmp_path):
    records = [
        record(number, department="Design", position="Designer") for number in range(4)
    ]
    records.append(record("misspelt", department="Desgn", position="designer"))
    records.append(record("title like a department", position="Desgn"))
    jobs_df = harmonized_jobs(spark, write_data_dir(tmp_path, records))
    assert collect_sorted_rows(jobs_df.groupBy("department", "position").count()) == [
        ("Assembly", "Desgn", 1),
        ("Design", "Designer", 5),
    ]


def test_rare_title_with_own_position_id_is_not_a_typo(spark):
    rows = (
        [("Banker", 1)] * 600 + [("Baker", 2)] * 4 + [("Bankr", 1)] * 4 + [("Bnker", 9)]
    )
    spellings_df = build_spelling_map(
        frame(spark, rows, "position string, positionid int"), [POSITION]
    )
    assert collect_sorted_rows(spellings_df.filter("match = 'typo'"), "label") == [
        ("Bankr",),
        ("Bnker",),
    ]


def test_sample_has_fourteen_standard_departments(spark, data_root):
    spellings_df = job_title_harmonization(spark, str(data_root / "sf0.1"))
    assert (
        spellings_df.filter("dimension = 'department' AND match = 'standard'").count()
        == 14
    )


def test_standard_titles_agree_with_held_out_position_ids(spark, data_root):
    cleaned_df = clean_labels(read_roster(spark, str(data_root / "sf0.1")))
    known_positions_df = cleaned_df.filter(
        "positionid IS NOT NULL AND position NOT IN ('', 'Unknown')"
    )
    id_counts_by_title = defaultdict(Counter)
    for position_id, title, count in (
        known_positions_df.groupBy("positionid", "position").count().collect()
    ):
        id_counts_by_title[title][position_id] += count
    id_by_title = {
        title: id_counts.most_common(1)[0][0]
        for title, id_counts in id_counts_by_title.items()
    }

    spellings_df = build_spelling_map(known_positions_df.drop("positionid"), [POSITION])
    remapped_rows = spellings_df.filter("match <> 'standard'").collect()
    correct_count = sum(
        id_by_title[row.label] == id_by_title[row.standard_label]
        for row in remapped_rows
    )
    assert correct_count >= 0.95 * len(remapped_rows)
    assert len(id_counts_by_title) - len(remapped_rows) <= 1.05 * len(
        set(id_by_title.values())
    )
