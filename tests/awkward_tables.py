"""Source tables with a high density of edge cases that are rare in real data.

All codes, cells and files are synthetic, and many are deliberately malformed.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from marginbook.sources import SALES_PLAN
from marginbook.sources.schemas import DECIMAL_MEASURES, TEXT_MEASURES
from tests.support import Row, date_range, plan_row, write_tables

REGULAR_ARTICLES = [
    "МИКС",
    "ТОР-1",
    "top-2",
    "КОТ-11",
    'A;"B"',
    "idle",
    "late",
    " ТОР-1 ",
]
EDGE_CASE_ARTICLES = [
    None,
    "",
    " ",
    "TOP-1",
    "тор-",
    "КОТ-111",
    "КОТ-1",
    "top-3",
    "a\nb",
    "😀x",
    "￥x",
    "x",
]
SUBJECTS = ["Кружки", "Кружки", "кружки", "Ножи, наборы", "", None]
EDGE_CASE_DATES = [
    None,
    "",
    "31.02.2025",
    "1.1.25",
    "01.02.2025\n",
    " 1.2.2025",
    "итого",
    "٠١.٠١.2025",
]
EDGE_CASE_AMOUNTS = [None, None, 0, -2, -0.5, 0.0001, 90]
EDGE_CASE_CELLS = [
    *(None, "", " ", "—", ".", ",", "н/д", "#ДЕЛ/0!", "４２", "ждём, пока. " * 900),
    *(
        "12,5",
        "1 234,56 ₽",
        "12.50 шт.",
        "12.",
        ".5",
        "..5",
        "1.234,56",
        "-7",
        "(3.5)",
        "р.-9",
    ),
    *(
        "1e5",
        "7\n",
        "0.00004",
        "0.00005",
        "1" * 20,
        "0" * 50 + "3",
        "10-15",
        "07.04.2025",
    ),
]
DAYS = [
    *date_range(date(2024, 2, 10), 30),
    *date_range(date(2024, 8, 25), 15),
    *date_range(date(2024, 12, 20), 80),
    *date_range(date(2025, 7, 1), 135),
    *date_range(date(2025, 12, 25), 14),
]


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    generator = _EdgeCaseGenerator(seed)
    return write_tables(
        folder,
        sales_plan=generator.plan(),
        product_directory=generator.directory(),
        plan_changes=generator.plan_changes(),
        plan_sheets=generator.sheets(),
        directory_changes=generator.directory_changes(),
        article_renames=generator.renames(),
        report_runs=generator.runs(),
    )


class _EdgeCaseGenerator(random.Random):
    def sometimes(self, probability: float, edge_cases: list, default):
        return self.choice(edge_cases) if self.random() < probability else default

    def with_copies(self, rows: list[Row]) -> list[Row]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def article(self) -> str | None:
        return self.sometimes(0.2, EDGE_CASE_ARTICLES, self.choice(REGULAR_ARTICLES))

    def row(self, article: str | None, day: date) -> Row:
        row = plan_row(article, day)
        date_variants = [row["date_text"], f"{day.day}.{day.month}.{day.year}"]
        row["date_text"] = self.sometimes(
            0.04, EDGE_CASE_DATES, self.choice(date_variants)
        )
        row["plan_year"] = self.sometimes(
            0.05, [None, 25, 2024, 2025], row["plan_year"]
        )
        row["plan_month"] = self.sometimes(
            0.05, [None, 0, 13, 3, 10], row["plan_month"]
        )
        for name in DECIMAL_MEASURES:
            row[name] = self.sometimes(0.3, EDGE_CASE_AMOUNTS, self.randint(1, 6))
        for name in TEXT_MEASURES:
            row[f"{name}_text"] = self.sometimes(
                0.2, EDGE_CASE_CELLS, str(self.randint(0, 3))
            )
        if article == "idle":
            row["orders_fact"] = self.choice([None, 0, 0])
            row["stock_text"] = self.choice(["5", "6", ""])
        return row

    def plan(self) -> list[Row]:
        articles = REGULAR_ARTICLES + ["МИКС"] * 3
        regular_rows = [
            self.row(article, day)
            for article in articles
            for day in DAYS
            if self.random() < 0.9 and (article != "late" or day >= date(2025, 8, 20))
        ]
        edge_case_rows = [
            self.row(self.choice(EDGE_CASE_ARTICLES), self.choice(DAYS))
            for _ in range(250)
        ]
        return self.with_copies(regular_rows + edge_case_rows)

    def directory(self) -> list[Row]:
        articles = [
            *REGULAR_ARTICLES[:6],
            *REGULAR_ARTICLES[:3],
            None,
            "",
            "unused",
            "😀y",
            "xx",
            "TOP-2",
        ]
        entries = [
            {"article": article, "subject": self.choice(SUBJECTS)}
            for article in articles
        ]
        return self.with_copies(entries)

    def op(self) -> str:
        return self.sometimes(0.35, ["delete", "delete", "comment", "UPSERT"], "upsert")

    def plan_changes(self) -> list[Row]:
        changes = []
        for change_id in range(500):
            changed_at = datetime(2025, 10, 31) + timedelta(
                minutes=15 * self.randrange(160)
            )
            changed_at += timedelta(microseconds=self.sometimes(0.2, [1, -1], 0))
            delay = timedelta(
                seconds=self.choice([0, -0.5, 3600, 3600.9, 3601, 90_000])
            )
            day = self.sometimes(0.6, DAYS[228:234], self.choice(DAYS))
            entry = {
                "change_id": change_id,
                "changed_at": changed_at,
                "logged_at": changed_at + delay,
                "editor_id": self.choice([None, 1, 1, 2, 3]),
                "op": self.op(),
            }
            changes.append(entry | self.row(self.article(), day))
        return self.with_copies(changes)

    def directory_changes(self) -> list[Row]:
        time_offsets = [
            timedelta(0),
            timedelta(hours=12),
            timedelta(days=1, microseconds=-1),
        ]
        changes = [
            {
                "change_id": change_id,
                "changed_at": datetime.fromordinal(self.choice(DAYS[::25]).toordinal())
                + self.choice(time_offsets),
                "op": self.op(),
                "article": self.choice(
                    [
                        None,
                        "unknown",
                        "late",
                        *REGULAR_ARTICLES[:2],
                        *REGULAR_ARTICLES[:3],
                    ]
                ),
                "subject": self.choice(SUBJECTS),
            }
            for change_id in range(120)
        ]
        return self.with_copies(changes)

    def sheet(self) -> str:
        fields = self.sample(SALES_PLAN.fields, k=self.choice([21, 21, 19]))
        headers = [field.title for field in fields] + self.choice(
            [[], ["заметка"], ["дата"]]
        )
        lines = [self.line(headers)]
        for _ in range(self.randrange(40)):
            row = self.row(self.article(), self.choice(DAYS[220:240]))
            edge_case_numbers = [
                "1 000,5",
                "-0,25",
                " ",
                "1.23456",
                "1" * 15,
                "+1",
                "#Н/Д",
                "2025 ",
            ]
            cells = [
                self.sometimes(0.02, edge_case_numbers, row[field.name])
                for field in fields
            ]
            line = self.line(cells + ["x"] * (len(headers) - len(cells)))
            lines.append(
                self.sometimes(
                    0.15, ["", " ", line + ";", '"' + line, line + '"'], line
                )
            )
        line_ending = self.choice(["\n", "\r\n"])
        return (
            self.choice(["", "\N{BOM}"])
            + line_ending.join(lines)
            + self.choice(["", line_ending])
        )

    def line(self, cells: list) -> str:
        texts = ["" if cell is None else str(cell).replace("\n", " ") for cell in cells]
        quoted_texts = ['"' + text.replace('"', '""') + '"' for text in texts]
        return ";".join(
            quoted_text if '"' in text or self.random() < 0.05 else text
            for text, quoted_text in zip(texts, quoted_texts)
        )

    def sheets(self) -> list[Row]:
        texts = [
            None,
            "",
            "\n" + self.sheet(),
            '"' + self.sheet(),
            self.sheet().partition("\n")[2],
        ]
        texts += [self.sheet() for _ in range(20)]
        return [
            {
                "file_id": file_id,
                "file_name": f"plan-{file_id % 4}.csv",
                "uploaded_at": datetime(2025, 10, self.randint(16, 19)),
                "file_text": text,
            }
            for file_id, text in enumerate(texts)
        ]

    def renames(self) -> list[Row]:
        chain = ["x", *self.sample([f"old-{step}" for step in range(30)], k=30), "late"]
        pairs = [
            *zip(chain, chain[1:]),
            ("TOP-1", "ТОР-1"),
            ("ТОР-1", "TOP-1"),
            ("TOP-1", "ТОР-1"),
        ]
        pairs += [
            ("idle", "idle"),
            (None, "top-2"),
            ("top-2", None),
            ("", "МИКС"),
            (" ", "МИКС"),
        ]
        return [
            {
                "rename_id": rename_id,
                "renamed_at": datetime(2025, self.randint(1, 3), 1),
                "old_article": old,
                "new_article": new,
            }
            for rename_id, (old, new) in enumerate(pairs)
        ]

    def runs(self) -> list[Row]:
        run_params = [
            *((2025, date(2025, month, 1)) for month in (1, 2, 2, 3)),
            *((year, date(2024, 2, 29)) for year in (2023, 2024, None)),
            (2025, date(2026, 1, 1)),
            (2025, None),
        ]
        return [
            {"run_id": run_id, "report_year": year, "as_of": as_of}
            for run_id, (year, as_of) in enumerate(run_params, start=1)
        ]
