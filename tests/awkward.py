"""A small, deliberately corrupted synthetic dataset for the tests.

It concentrates edge cases that are rare in real extracts: boundary dates and numbers,
near-identical labels, manager cycles, tied and duplicate updates, malformed CSV lines, and skewed
keys that account for a third of the rows.
"""

import random
from datetime import date, datetime, timedelta

from tests.support import HEADER, csv_line, edit, record

BLANKS = [None, "", "  ", "Unknown", " Unknown ", "unknown", "\t", "\u00a0"]
EDGE_CASE_DATES = [
    *BLANKS,
    *[
        "7/5/2011 0:00",
        "13/05/2011",
        "2011.7.5",
        " 2011 07 05x",
        "0007/0005/2011",
        "7/5/20111",
    ],
    *[
        "07/10/83",
        "07/10/00",
        "15/02/30",
        "16/02/29",
        "2/29/1900",
        "2/29/2000",
        "10/10/1582",
    ],
    *[
        "1/1/0001",
        "12/31/9999",
        "9/21/1677",
        "9/22/1677",
        "4/11/2262",
        "4/12/2262",
        "1/1/1900",
    ],
    *[
        "12/31/2024",
        "1/1/2025",
        "1/2/2025",
        "5 July 2011",
        "٧/٥/٢٠١١",
        "7/5/2011\nsee note",
    ],
]
EDGE_CASE_NUMBERS = [
    *BLANKS,
    *[
        "$62,506.50",
        "(500)",
        "65K",
        "4/5",
        ".5",
        "5.",
        "-.5",
        "-0",
        "10-20",
        "1.2.3",
        "-",
        ".",
    ],
    *[
        "0",
        "-40000",
        "0.0000005",
        "-0.0000005",
        "9999.999999",
        "10000",
        "1000000",
        "1000000.01",
    ],
    *["12345678901.123456", "100000000000000", "9" * 60, "0" * 50 + "7", "１２３"],
]
EDGE_CASE_INTEGERS = [
    "",
    " ",
    "1.0",
    "1e2",
    "+7",
    " -7 ",
    "\t7",
    2**31 - 1,
    2**31,
    "٧",
    "0" * 30,
]
EDGE_CASE_COUNTS = [None, -3, 0, 30, 31, 400]
EDGE_CASE_TEXT = [
    'say "no", twice',
    "back\\slash\\",
    "two\nlines",
    "# 1",
    "𝒵 last",
    "￮ wide",
    ".",
]


def roster(size: int = 900) -> list[dict]:
    """Generate raw records with unique IDs, some differing only in leading or trailing spaces."""
    rng = random.Random(1)
    ids = [
        *map(str, range(size)),
        " 7",
        "7 ",
        "  7",
        " 12",
        "007",
        "",
        " ",
        "Unknown",
        "𝒵",
        "￮",
    ]
    rows = [_random_record(rng, empid, size) for empid in ids]
    manager_ids = {
        0: None,
        1: "0",
        2: "2",
        3: "4",
        4: " 5 ",
        5: "3",
        6: "nobody",
        100: "1",
    }
    manager_ids |= {index: str(index - 1) for index in range(101, 170)}
    for index, manager_id in manager_ids.items():
        rows[index]["managerid"] = manager_id
    # A chain of 40 records for one person whose ZIP code and name change alternately.
    for step, row in enumerate(rng.sample(rows, 40)):
        row.update(employee_name=f"Vell {step // 2}", zip=f"z{(step + 1) // 2}")
        row.update(dob="2/2/1972", dateofhire="3/3/2003")
    return rows


def updates(size: int = 900, roster_size: int = 900) -> list[dict]:
    """Generate out-of-order updates with a one-month gap, tied timestamps and a hot key.

    About a third of the updates target the same record.
    """
    rng = random.Random(2)
    ids = [*map(str, range(roster_size - 150, roster_size + 60)), " 7", "7  ", ""]
    delays = [0, -0.5, -90, 61.5, 168 * 3600, 168 * 3600 + 0.000001, 40 * 86400]
    tied_times = [
        datetime(2025, 2, 1),
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 31, 23, 59, 59),
    ]
    rows = []
    for update_id in rng.sample(range(-10, size * 2), size):
        changed_at = datetime(2025, rng.choice([1, 2, 3, 5]), 1) + timedelta(
            days=rng.random() * 27
        )
        changed_at = rng.choice(tied_times) if rng.random() < 0.2 else changed_at
        sent_at = changed_at + timedelta(seconds=rng.choice(delays))
        empid = "7" if rng.random() < 1 / 3 else rng.choice(ids)
        values = (
            _random_record(rng, empid, roster_size)
            if rng.random() < 0.7
            else record(empid)
        )
        if rng.random() < 0.3:
            values.update(
                dateoftermination=_random_date_string(rng, 2025, 60),
                department=f"Unit {update_id % 4}",
            )
        operation = rng.choices(["upsert", "delete", "DELETE"], [16, 3, 1])[0]
        del values["empid"]
        rows.append(
            edit(
                update_id,
                empid,
                changed_at.isoformat(),
                sent_at.isoformat(),
                operation,
                **values,
            )
        )
    return rows + rng.choices(rows, k=60) + rows[:1] * 40


def lines() -> list[tuple]:
    """Generate numbered lines for valid, malformed and empty CSV files, some with unusual names."""
    rng = random.Random(3)

    def generate_valid_lines(prefix: str, count: int) -> list[str]:
        records = (
            _random_record(rng, f"{prefix}{index}", count) for index in range(count)
        )
        return [csv_line(row).replace("\n", " ") for row in records]

    unquoted = csv_line(record("p")).replace('"', "")
    bad_lines = [
        *[
            "",
            " ",
            HEADER,
            unquoted,
            unquoted + ",",
            unquoted[:-1],
            '"' + unquoted,
            unquoted.replace(",p,", ",,"),
        ],
        *[unquoted.replace("Fitter", text) for text in ('Fit"ter', '"Fitter" ')],
        *[
            csv_line(record(f"i{n}", absences=text))
            for n, text in enumerate(EDGE_CASE_INTEGERS)
        ],
        *[
            csv_line(record("")),
            csv_line(record("b1", termd="x")),
            csv_line(record("shared")),
        ],
        *[csv_line(record("copy"))] * 90,
    ]
    files = {
        "north.csv": [
            "\ufeff" + HEADER.upper(),
            *generate_valid_lines("a", 60),
            csv_line(record(" shared")),
        ],
        "_süd 100%+[1]=a:b.csv": [
            csv_line(record("header")),
            *generate_valid_lines("b", 60),
        ],
        "damaged.csv": ["", *generate_valid_lines("c", 20), *bad_lines],
        "overlap.csv": [
            HEADER,
            *generate_valid_lines("d", 20),
            csv_line(record("shared")),
        ],
        "007": [HEADER],
    }
    rows = [
        (name, line_no, text)
        for name in files
        for line_no, text in enumerate(files[name], start=1)
    ]
    rng.shuffle(rows)
    return [(line_id, *row) for line_id, row in enumerate(rows)]


def _random_date_string(rng: random.Random, year: int, days: int) -> str:
    day = date(year, 1, 1) + timedelta(days=rng.randrange(days))
    return day.strftime(rng.choice(["%m/%d/%Y", "%Y-%m-%d"]))


def _random_record(rng: random.Random, empid: str, size: int) -> dict:
    def maybe_corrupt(value, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.12 else value

    use_hot_keys = rng.random() < 1 / 3
    is_terminated = rng.random() < 0.4
    termination_date = (
        "5/31/2023" if use_hot_keys else _random_date_string(rng, 2021, 1500)
    )
    return record(
        empid,
        employee_name=maybe_corrupt(
            f"Tarn, {rng.randrange(200)}", [*BLANKS, *EDGE_CASE_TEXT, "TARN,1"]
        ),
        sex=maybe_corrupt(rng.choice("FM"), [*BLANKS, " m", "woman", "\tF"]),
        genderid=rng.choice([0, 1, 2, None]),
        deptid=rng.choice([1, 2, None]),
        positionid=rng.choice([1, -1]),
        salary=maybe_corrupt(
            "42000" if use_hot_keys else str(rng.randrange(30_000, 90_000)),
            EDGE_CASE_NUMBERS,
        ),
        termd=maybe_corrupt(int(is_terminated), [None, 2, 1]),
        position=maybe_corrupt(
            rng.choice(["Fitter", "Clerk", "Chef"]),
            [*BLANKS, *EDGE_CASE_TEXT, "FIT TER"],
        ),
        zip=maybe_corrupt(str(rng.randrange(4)), BLANKS),
        dob=maybe_corrupt(_random_date_string(rng, 1980, 30), EDGE_CASE_DATES),
        racedesc=maybe_corrupt(
            rng.choice(["Avrenic", "Ólvenic"]), [*BLANKS, "ólvenic", "Avrenic."]
        ),
        dateofhire=maybe_corrupt(_random_date_string(rng, 2019, 2200), EDGE_CASE_DATES),
        dateoftermination=maybe_corrupt(
            termination_date if is_terminated else None, EDGE_CASE_DATES
        ),
        termreason=maybe_corrupt(
            rng.choice(["Health", "Pay too low", None]), [*BLANKS, *EDGE_CASE_TEXT]
        ),
        employmentstatus=maybe_corrupt(
            "Employed", [*BLANKS, "TERMINATED", "Not terminated"]
        ),
        department=maybe_corrupt(
            rng.choice(["Assembly", "Lab"]), [*BLANKS, "assembly", "Tax, Audit"]
        ),
        managername=maybe_corrupt(
            "Ysmerel Quorvandt" if use_hot_keys else f"Boss {rng.randrange(25)}", BLANKS
        ),
        managerid=maybe_corrupt(
            "1" if use_hot_keys else str(rng.randrange(size)), [*BLANKS, "2", "5", "6"]
        ),
        recruitmentsource=maybe_corrupt(rng.choice(["Fair", "Tip"]), BLANKS),
        performancescore=maybe_corrupt(
            rng.choice(["Meets", "EXCELS", "poor"]), [*BLANKS, " Unsatisf "]
        ),
        engagementsurvey=maybe_corrupt(f"{rng.uniform(1, 5):.2f}", EDGE_CASE_NUMBERS),
        empsatisfaction=maybe_corrupt(str(rng.randint(1, 5)), EDGE_CASE_NUMBERS),
        specialprojectscount=maybe_corrupt(rng.randrange(5), EDGE_CASE_COUNTS),
        dayslatelast30=maybe_corrupt(rng.randrange(4), EDGE_CASE_COUNTS),
        absences=maybe_corrupt(rng.randrange(20), EDGE_CASE_COUNTS),
    )
