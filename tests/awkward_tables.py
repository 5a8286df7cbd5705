"""Small edge-case tables for tests. All data, including the corrupt text, is synthetic.

Keys are skewed: one file, document ID and cluster each account for about a third of their table.
Timestamps use coarse steps around New York's March 2025 daylight saving gap, so that ties and exact
boundary values are common.
"""

import random
from datetime import datetime, timedelta

BASE_TIMESTAMP = datetime(2025, 3, 9, 1)

COMMON_WORDS = "alpha beta gamma delta the of a and Alpha BETA".split()
RARE_WORDS = [
    *"don't e-mail foo_bar 2024 007 3.14 null NaN canción niño straße über ab abc abcd".split(),
    *"colourful colorful colorfull colorfully dolorful unrelated warehouse warehouses".split(),
    *[
        "İSTANBUL",
        "\u212aelvin",
        "cancio\u0301n",
        "日本語の文",
        "жёлтый",
        "x\U0001f600yz",
    ],
    *[
        "zero\u200bwidth",
        "line\u2028break",
        "next\x85line",
        "nul\x00byte",
        "end\uffffmark",
    ],
    *[
        "<b>bold</b>",
        "tab\tbed",
        "no\xa0break",
        "q" * 1200,
        "q" * 700 + "r" + "q" * 500,
    ],
]
CORPUS_PATHS = [
    *[
        "input/novelas/a.txt",
        "input/novelas/saga/tome 1.txt",
        "input/novelas/_notes.txt",
    ],
    *["input/novelas/.swap", "input/novelas/_hidden/seen.txt", "input/novelas/_a=b"],
    *[
        "input/novelas/input/novelas/twice.txt",
        "input/novelas_old/b.txt",
        "input/Novelas/c.txt",
    ],
    *["input/corpus/page+1%20b", "input/corpus/100%", "input/corpus/year=2024/d.txt"],
    *[
        "input/corpus/deep/month=1/e.txt",
        "input/corpus/12:30.log",
        "input/corpus/plain.gz",
    ],
    *[
        "input/corpus/f.piece-000001",
        "input/corpus/[x]*{y}?.txt",
        "input/wikipedia/ñandú#1.txt",
    ],
    *["input/_drafts/g.txt", "input/loose.txt", "elsewhere/novelas/h.txt"],
]
CSV_PATHS = [
    f"output/csv_limpios/{name}"
    for name in [
        "part-00000",
        "part-00001",
        "part-10",
        "part-9",
        "part-retry/part-00001",
    ]
    + ["part-a b+c%41", "Part-00002", "extra.csv", "_rescued.csv", "day=1/.late.csv"]
]
CSV_LINES = [
    *[
        "",
        " \t",
        ",",
        '""',
        '"',
        'lone,"',
        '"",""',
        "id,text",
        "only",
        "7,",
        ",orphan words",
    ],
    *[
        'd2,"beta, gamma"',
        "d3,delta, lost",
        r'd4,"say \"alpha\", twice"',
        'd5,"never closed, x',
    ],
    *[
        'tail of it",more',
        'd6,a "literal" quote',
        '"d,7",alpha',
        " d8 , padded ",
        "#9,comment",
    ],
    *[
        "\x01",
        "\x0c",
        "\x00id,nul",
        "\xa0",
        '\t"d10",tab first',
        'd11, "space first, cut"',
    ],
    *[
        "wide,first" + ",x" * 21_000,
        'long,"' + "word, " * 5_000 + '"',
        "d9,end\uffffmark",
    ],
]
DOC_IDS = [
    None,
    "",
    " ",
    "0",
    "000",
    "7",
    "007",
    "7 ",
    "D7",
    "d7",
    "a, b",
    "\uff5e",
    "\U0001f600",
]
SHARDS = ["part-00000", "part-00001", "part-10", "part-9", "part-r 1/x", "other", ""]
CLUSTERS = ["c-hot", "c-hot", "c-a", "c-b", "C-A", "c-unlisted"]
STATES = (
    ["COMPLETED"] * 9
    + ["FAILED"] * 2
    + ["CANCELLED", "INTERRUPTED", "RUNNING", "completed"]
)
METRICS = ["ContainerAllocated", "MemoryAllocatedMB"] * 4 + [
    "MemoryTotalMB",
    "containerallocated",
]
EDGE_CASE_VALUES = [None, -1.0, 0.0, 0.0, float("nan"), float("inf"), float("-inf")]
INPUT_PATHS = [
    *["input_escala/crudos_25/*/*"] * 6,
    *["input_escala/csv_75/", "input_escala/crudos_100/*/*", "input_escala/csv_250/"],
    *["input/nov*", "input/novelas", "*", "missing/", None],
]
OUTPUT_PATHS = [
    "out/1/",
    "out/1",
    "out/10/",
    "out/2/",
    "out/3/",
    "out/4/",
    "out",
    "",
    None,
]


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    return {
        "documents": [(doc_id, _random_text_or_none(rng)) for doc_id in range(60)],
        "corpus_lines": _corpus_lines(rng),
        "csv_lines": _csv_lines(rng),
        "doc_records": _doc_records(rng),
        "doc_changes": _doc_changes(rng),
        "saved_searches": _saved_searches(rng),
        "tier_members": [
            *[
                (10, "nothing"),
                (25, "novelas"),
                (75, "novelas"),
                (75, "corpus"),
                (75, "absent"),
            ],
            *[(100, "novelas"), (100, "novelas"), (100, "corpus"), (100, "wikipedia")],
        ],
        "object_listing": _object_listing(rng),
        "cluster_specs": [
            (cluster_id, None, None, None, core_count)
            for cluster_id, core_count in [
                ("c-hot", 4),
                ("c-a", 8),
                ("c-b", None),
                ("C-A", 0),
            ]
        ],
        "job_runs": _job_runs(rng),
        "run_polls": _run_polls(rng),
        "metric_samples": _metric_samples(rng),
        "taxi_trips": _taxi_trips(rng),
    }


def _random_text(rng):
    pools = rng.choices(
        [COMMON_WORDS, RARE_WORDS], [4, 1], k=rng.choice([0, 1, 1, 2, 6, 12])
    )
    return rng.choice([" ", " ", ",  "]).join(rng.choice(pool) for pool in pools)


def _random_text_or_none(rng):
    return None if rng.random() < 0.1 else f"{_random_text(rng)}\n{_random_text(rng)}"


def _random_doc_id(rng):
    return rng.choice(
        ["unknown", "unknown", rng.choice(DOC_IDS), *[str(rng.randrange(900))] * 3]
    )


def _random_timestamp(rng, steps=500):
    offset_us = rng.choice([0, 0, 0, 0, 1, 999_999])
    return BASE_TIMESTAMP + timedelta(
        seconds=100 * rng.randrange(steps), microseconds=offset_us
    )


def _with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _corpus_lines(rng):
    paths = CORPUS_PATHS * 12 + ["input/wikipedia/dump.txt"] * 130
    line_numbers = rng.sample(range(-(10**15), 10**15), len(paths))
    lines = [
        (path, line_no, _random_text(rng)) for path, line_no in zip(paths, line_numbers)
    ]
    return [*lines, ("input/blank/only.txt", 1, ""), ("input/novelas/blank.txt", 5, "")]


def _csv_lines(rng):
    valid_lines = [
        f'{rng.choice(["7", "007", "10", "2", "ñ"])},"{_random_text(rng)}"'
        for _ in range(80)
    ]
    lines = CSV_LINES * 2 + valid_lines
    return [
        (CSV_PATHS[i % len(CSV_PATHS)], 3 * i, line) for i, line in enumerate(lines)
    ]


def _doc_records(rng):
    records = [
        (rng.choice(SHARDS), i, _random_doc_id(rng), _random_text_or_none(rng))
        for i in range(700)
    ]
    return [
        *records,
        ("part-termless", 1, "silent", None),
        ("other", -1, None, "ownerless"),
    ]


def _doc_changes(rng):
    change_types = ["upsert"] * 6 + ["delete", "delete", "UPSERT", None]
    changes = [
        (
            i,
            _random_doc_id(rng),
            rng.choice(change_types),
            BASE_TIMESTAMP + timedelta(hours=hours),
            _random_text_or_none(rng),
        )
        for i, hours in enumerate(rng.choices(range(12), k=150))
    ]
    return _with_duplicates(rng, changes)


def _saved_searches(rng):
    edge_cases = [
        *[
            (None, None),
            ("", "alpha"),
            ("the of", None),
            ("alpha", "alpha"),
            ("alpha alpha", ""),
        ],
        *[
            ("BETA, alpha", "the"),
            ("beta alpha", None),
            ("alpha the beta", None),
            ("a", None),
        ],
        *[
            ("alpah bet gama abx", None),
            ("colourfull wrehose xxwarehouse", None),
            ("q" * 1202, ""),
        ],
    ]
    searches = edge_cases + [
        (_random_text(rng), rng.choice([None, _random_text(rng)])) for _ in range(30)
    ]
    return [(search_id, *search) for search_id, search in enumerate(searches)]


def _object_listing(rng):
    tier_paths = [
        path.replace("input/", "input_escala/crudos_75/", 1)
        for path in CORPUS_PATHS[:14]
    ]
    extra_paths = [
        *[
            "input/novelas/",
            "input_escala/crudos_25/",
            "input_escala/crudos_25/novelas/a.txt",
        ],
        *[
            "input_escala/crudos_5/x",
            "output/csv_limpios/part-retry/",
            "rootfile",
            "/lead",
            "a//b",
        ],
        *[
            "out/1/_SUCCESS",
            "out/1/part-0",
            "out/1/part-1/nested",
            "out/10/part-0",
            "out/2/",
        ],
        "out/3/_temporary/_SUCCESS",
    ]
    return [
        (
            path,
            rng.choice([0, 10, 10, 10, 5 << 30]),
            _random_timestamp(rng),
            rng.choice("aaab"),
        )
        for path in CORPUS_PATHS + CSV_PATHS + tier_paths + extra_paths
    ]


def _random_timeline(rng):
    created = _random_timestamp(rng)
    started = rng.choice(
        [None, created, created + timedelta(seconds=rng.choice([100, 0.5, -0.5]))]
    )
    duration_s = rng.choice(
        [-700, -600, -500, -400.5, -0.4, 0, 0.4, 3000, *[100, 200, 300, 99.9] * 4]
    )
    ended = (
        None
        if rng.random() < 0.08
        else (started or created) + timedelta(seconds=duration_s)
    )
    return created, started, ended


def _job_runs(rng):
    names = ["count"] * 6 + ["Count", "índice \U0001f600", "n" * 50]
    runs = [
        (run_id, *map(rng.choice, (CLUSTERS, names, STATES)), *_random_timeline(rng))
        + (rng.choice(INPUT_PATHS), rng.choice(OUTPUT_PATHS))
        for run_id in rng.sample(range(1000), 300)
    ]
    before_epoch = datetime(1969, 12, 31, 23, 50)
    return [
        *runs,
        (
            1000,
            "c-b",
            "endless",
            "FAILED",
            BASE_TIMESTAMP,
            None,
            datetime(9999, 12, 31),
            None,
            None,
        ),
        (
            1001,
            "c-b",
            "early",
            "FAILED",
            before_epoch,
            None,
            datetime(1970, 1, 1),
            None,
            None,
        ),
        (
            1002,
            "c-unsampled",
            "count",
            "COMPLETED",
            BASE_TIMESTAMP,
            None,
            _random_timestamp(rng),
            None,
            None,
        ),
    ]


def _run_polls(rng):
    def make_status():
        created, started, ended = _random_timeline(rng)
        timeline = rng.choice(
            [None, (None, None, ended), *[(created, started, ended)] * 6]
        )
        return rng.choice(
            [None, (None, timeline), *[(rng.choice(STATES[5:]), timeline)] * 6]
        )

    polls = [
        (
            i,
            rng.randrange(90),
            rng.choice(CLUSTERS),
            _random_timestamp(rng, 4),
            "polled",
            make_status(),
        )
        for i in range(250)
    ]
    return _with_duplicates(rng, polls)


def _metric_samples(rng):
    def make_sample(cluster_id, metric, ts):
        value = (
            rng.choice(EDGE_CASE_VALUES)
            if rng.random() < 0.2
            else rng.randrange(1, 20) / 2
        )
        delay = timedelta(seconds=rng.choice([-5, 5, 5, 5, 3600, 3600.000001, 90_000]))
        return cluster_id, metric, ts, value, ts + delay

    samples = [
        make_sample(*map(rng.choice, (CLUSTERS, METRICS)), _random_timestamp(rng))
        for _ in range(2000)
    ]
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000)
    return _with_duplicates(
        rng, samples + [make_sample("c-b", name, before_epoch) for name in METRICS]
    )


def _taxi_trips(rng):
    def make_trip(trip_id):
        outlier_times = [
            datetime(987, 1, 31, 23, 59),
            datetime(2025, 4, 1),
            datetime(9999, 1, 1),
        ]
        pickup = rng.choice(
            [None, rng.choice(outlier_times), *[_random_timestamp(rng)] * 6]
        )
        duration_s = rng.choice([None, -60, 0, 0.5, 100_000, *[600] * 8])
        dropoff = (
            None
            if duration_s is None
            else (pickup or BASE_TIMESTAMP) + timedelta(seconds=duration_s)
        )
        zones_and_passengers = rng.choices([None, 0, 1, 1, 2], k=3)
        distance = rng.choice([*EDGE_CASE_VALUES, *[1.5, 2.0, 19.9, 3000.0] * 5])
        payment_type = rng.choice([None, "", " Card ", "card", "cash", "crédito"])
        amounts = rng.choices([None, -500, 0, 1250, 1250, 10**15], k=2)
        return (
            trip_id,
            pickup,
            dropoff,
            *zones_and_passengers,
            distance,
            payment_type,
            *amounts,
        )

    return _with_duplicates(rng, [make_trip(trip_id) for trip_id in range(300)])
