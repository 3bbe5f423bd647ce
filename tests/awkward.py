"""Small tables of edge-case rows. All names, addresses and typos are synthetic.

The data covers key skew (a third of the rows share one key), tied timestamps, timestamps at or
near midnight, nulls in any column, orphaned foreign keys, near-miss codes, and long chains of
linked documents.
"""

import random
from datetime import datetime, timedelta
from typing import Any

from quilltally import codes
from tests.support import Record

NAMES = [
    *(f"user{number}" for number in range(30)),
    *(
        "",
        "null",
        "User1",
        "user1 ",
        'o\'neil, "x"',
        "\u00e9",
        "e\u0301",
        "\uff5a",
        "\U0001d4c6",
    ),
]
TYPES = [
    *(codes.CREATE_DOCUMENT, codes.EXPORT_DOCUMENT) * 2,
    *(codes.DUPLICATE_DOCUMENT, codes.DELETE_DOCUMENT, "create document", "Other", ""),
]
MODULES = [
    *codes.HTR_MODULES * 4,
    *codes.LAYOUT_MODULES,
    *codes.KEYWORD_MODULES,
    "LaModule ",
]
IMPLEMENTATIONS = [
    *(name for names in codes.ENGINES.values() for name in names),
    *codes.ENGINES["htr"] * 3,
    *("CITlabHtrJob2", "CITlabHtrJob\n", "CITlabHtrJob\U0001d4c6", "citlabhtrjob", ""),
]
STATES = [
    *[codes.FINISHED] * 9,
    *[codes.FAILED] * 5,
    *(
        codes.RUNNING,
        codes.WAITING,
        " finished ",
        "FINISHED\n",
        "f\u0131nished",
        "\ufb01nished",
    ),
]
USER_AGENTS = [
    *("Linux; Android 9", "Android", "android", "iPad; like Macintosh", "iPhone"),
    *("Windows", "Macintosh", "Linux", "script", ""),
]
PAGE_RANGE_TOKENS = [
    *(
        "1",
        "2",
        " 3 ",
        "007",
        "1-3",
        "2-6",
        "5-5",
        "8-9",
        "11",
        "13-40",
        "100-300",
        "2147483647",
    ),
    *(
        "2147483646-2147483647",
        "2147483648",
        "0",
        "0-2",
        "9-7",
        "1-100001",
        "4-",
        "-2",
        "1-2-3",
    ),
    *("3 - 5", "+4", "5\n", "\t7", "\uff13", "x", ""),
]
DAYS_ARGUMENTS = [
    *("1", "7", "30", "+7", "007", "2", "90", "36500", "0" * 30 + "3"),
    *(
        "36501",
        "0",
        "-7",
        " 7",
        "7 ",
        "7\n",
        "7.0",
        "1e1",
        "++7",
        "\uff17",
        "",
        "9" * 20,
    ),
]
# Start and end dates of the default periods and ranges
BOUNDARY_TIMES = [
    datetime.fromisoformat(day)
    for day in (
        *(
            "2023-09-01",
            "2023-09-03",
            "2023-09-24",
            "2023-10-01",
            "2024-01-01",
            "2024-01-02",
        ),
        *("2024-01-21", "2024-01-22", "2024-01-28", "2024-02-01", "2024-02-05"),
    )
]
DURATIONS_MS = [
    0,
    -65_000,
    1,
    59_999,
    60_000,
    3_600_000,
    86_400_000,
    200_000_000,
    5_000_000_000,
]
TICK = timedelta(microseconds=1)


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def maybe(self, value: Any) -> Any:
        return None if self.random.random() < 0.05 else value

    def pick(self, values: Any) -> Any:
        return self.maybe(self.random.choice(values))

    def skewed(self, values: Any) -> Any:
        return values[0] if self.random.random() < 1 / 3 else self.pick(values)

    def instant(self) -> datetime:
        random_day = datetime(2023, 8, 15) + timedelta(days=self.random.randrange(180))
        last_week_day = datetime(2024, 1, 21) + timedelta(days=self.random.randrange(7))
        day = self.random.choice(
            [random_day, random_day, last_week_day, self.random.choice(BOUNDARY_TIMES)]
        )
        time_offset = timedelta(minutes=30 * self.random.choice([0, 0, 1, 2, 3, 25]))
        return day + time_offset + self.random.choice([-1, 0, 0, 1]) * TICK

    def action(self) -> Record:
        user_id = self.skewed(range(1, 70))
        event_time = self.instant()
        use_random_name = user_id is None or self.random.random() < 0.01
        load_delay = timedelta(hours=self.random.choice([-1, 0, 0, 1, 24, 300]))
        return {
            "user_id": user_id,
            "user_name": (
                self.pick(NAMES)
                if use_random_name
                else self.maybe(NAMES[user_id % len(NAMES)])
            ),
            "type_id": self.pick([1, 1, 2, 2, 3]),
            "time": self.maybe(event_time),
            "loaded_at": event_time.replace(minute=0, second=0, microsecond=0)
            + load_delay,
        }

    def job(self) -> Record:
        started_at = self.instant()
        start_ms = (started_at - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
        duration_ms = self.random.choice(
            [*DURATIONS_MS, *self.random.sample(range(10**7), 9)]
        )
        job = {
            "userid": self.pick(NAMES),
            "docid": self.pick(range(1, 70)),
            "session_history_id": self.skewed(range(1, 35)),
            "type": self.pick(TYPES),
            "module_name": self.pick(MODULES),
            "job_impl": self.pick(IMPLEMENTATIONS),
            "state": self.pick(STATES),
            "started": self.maybe(started_at),
            "starttime": self.pick([start_ms] * 30 + [0]),
            "endtime": self.pick([start_ms + duration_ms] * 60 + [0]),
            "total_work": self.pick([-1, 0, 1, 1, 2, 5, 40, 3_000_000_000]),
            "pages": self.maybe(
                ",".join(
                    self.random.choices(PAGE_RANGE_TOKENS, k=self.random.randint(1, 4))
                )
            ),
        }
        if self.random.random() < 1 / 3:
            job.update(userid=NAMES[0], docid=1, job_impl=codes.ENGINES["htr"][0])
        return job

    def change(self, change_id: int) -> Record:
        return {
            **self.job(),
            "change_id": change_id,
            "changed_at": datetime(2024, 2, 7)
            + timedelta(hours=self.random.randrange(40)),
            "deleted": self.random.random() < 0.1,
            "jobid": self.random.choice(
                [*[1] * 50, *range(2, 60), *range(70_000, 70_040), -5]
            ),
            "state": self.pick(
                [codes.WAITING, codes.RUNNING, codes.FINISHED, codes.FINISHED]
            ),
        }

    def with_repeats(self, rows: list[Record]) -> list[Record]:
        rows_with_duplicates = (
            rows
            + self.random.sample(rows, len(rows) // 10)
            + rows[:1] * (len(rows) // 10)
        )
        self.random.shuffle(rows_with_duplicates)
        return rows_with_duplicates


def awkward_tables(seed: int = 0) -> dict[str, list[Record]]:
    gen = _EdgeCaseGenerator(seed)
    chained_doc_ids = gen.random.sample(range(100, 160), 60)
    return {
        "actions": gen.with_repeats([gen.action() for _ in range(1500)]),
        "jobs": [gen.job() for _ in range(1500)],
        "job_changes": gen.with_repeats(
            [gen.change(change_id) for change_id in range(-20, 500)]
        ),
        "images": [{"created": gen.maybe(gen.instant())} for _ in range(900)],
        "doc_pages": [
            *(
                {"docid": gen.skewed(range(1, 70)), "image_id": gen.pick(range(1, 950))}
                for _ in range(700)
            ),
            *(
                {"docid": gen.pick(range(1, 12)), "image_id": gen.skewed(range(1, 30))}
                for _ in range(300)
            ),
            *(
                {"docid": docid, "image_id": 2000 + position + offset}
                for position, docid in enumerate(chained_doc_ids)
                for offset in (0, 1)
            ),
        ],
        "doc_md": [{"uploader": gen.skewed(NAMES)} for _ in range(60)],
        "session_history": [{"useragent": gen.pick(USER_AGENTS)} for _ in range(30)],
        "htr": [
            {
                "created": gen.maybe(gen.instant()),
                "nr_of_words": gen.pick([0, 7, 5_000_000_000]),
            }
            for _ in range(60)
        ],
        "users": [
            {
                "user_id": user_id,
                "user_name": gen.skewed(NAMES),
                "created": gen.maybe(gen.instant()),
                "is_active": gen.pick([True, True, True, False]),
            }
            for user_id in [*range(1, 60), *range(70, 110)]
        ],
        "report_requests": [
            {"launched_at": gen.maybe(gen.instant()), "days_arg": gen.maybe(days)}
            for days in DAYS_ARGUMENTS * 3
        ],
        "report_recipients": [
            {"address": address}
            for address in (" A@x.example ", "a@x.example", "", "  ", None)
        ],
    }
