"""Synthetic plant data that covers edge cases, including deliberately malformed values.

Timestamps lie on a coarse grid and values are sampled from short lists, so ties and exact boundary
cases, such as a gap of exactly ten minutes, occur frequently.
"""

import random
from pathlib import Path

from tests.building import (
    CONFIG_HEADER,
    MALFUNCTION_HEADER,
    PROGRAM_HEADER,
    SEAM_HEADER,
    make_timestamp,
    change,
    message,
    make_landing_line_rows,
    seam,
    write_tables,
)

INVALID_TIMESTAMPS = [
    *(
        "2024-02-30 10:00:00",
        "2024-03-04 24:00:00",
        "2024-3-4 10:00:00",
        "2024-03-04T10:00:00",
    ),
    *(
        "1969-12-31 23:59:59",
        "2100-01-01 00:00:00",
        "2024-03-04 10:00:00.5",
        "n/a",
        None,
    ),
    *("2024-03-04 10:00:60", "\t2024-03-04 10:00:00", "2024-03-04 10:00:00\u2028"),
]
EXTREME_TIMESTAMPS = [
    "1970-01-01 00:00:00",
    "01.01.2000 00:00:00",
    "2099-12-31 23:59:59.999",
]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "n/a",
        "NaN",
        "1e3",
        "-1",
        "0",
        "-0",
        "9999.9",
        "999999999.999",
        "1234567890",
    ),
    *("+5", ".5", "5.", "1.2345", "1.234,5", "٣", "5\u00a0", " 10 ", "010,0"),
]
STATUSES = ["OK"] * 5 + ["NOK"] * 4 + [" nok ", "Ok", "WAIT", " ", None]
TYPES = ["Fault"] * 4 + ["Warning"] * 3 + [" fault", "WARNING ", "Info", "Note", None]
TEXTS = [
    *(
        "Nozzle blocked",
        " nozzle BLOCKED",
        "Nozzle  blocked",
        "Air in hose",
        "Level low",
    ),
    *(
        "Düse prüfen",
        "DÜSE PRÜFEN",
        "胶桶余量不足",
        "\U0001f525 hot",
        "\uff5e wave",
        " ",
        None,
    ),
]
VALUES = ["10,5", "10.50", " 11", "11.0", "on", "ON ", "off", "1e3", " ", None]
COMMENTS = [
    None,
    '"',
    'say "hi"',
    "\\",
    'a\\"b',
    "\ttab\tbed ",
    "C:\\new",
    "#1",
    "\x01",
    "NULL",
]


class EdgeCasePlantGenerator:
    """Generate the test tables deterministically from a random seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def write(self, output_dir: Path) -> str:
        tree = self.tree()
        return write_tables(
            output_dir,
            landing_files=[
                (path, make_timestamp(days=self.pick([29, 29, 30, 31, 40])))
                for path in tree
            ],
            landing_lines=self.random.sample(
                lines := make_landing_line_rows(tree), len(lines)
            ),
            seam_history=self.with_reruns(self.seams()),
            malfunction_history=self.with_reruns([self.message() for _ in range(1500)]),
            config_history=self.with_reruns([self.change() for _ in range(400)]),
            report_history=self.reports(),
        )

    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.08):
        return (
            self.pick(edge_cases) if self.random.random() < edge_case_rate else default
        )

    def time(self) -> str | None:
        seconds = self.pick([0, 0, 0, 1, 2, 4, 6, 8, 23]) * 3600 + self.pick(
            [0, 0, 600, 3000]
        )
        timestamp = make_timestamp(
            seconds + self.mostly(0, [0.001, -0.001, 300], 0.2),
            self.random.randrange(9),
        )
        text = timestamp.strftime(self.pick(["%Y-%m-%d", "%d.%m.%Y"]) + " %H:%M:%S.%f")[
            :-3
        ]
        formatted = self.pick([text, text.removesuffix(".000"), f" {text} "])
        return self.mostly(formatted, INVALID_TIMESTAMPS + EXTREME_TIMESTAMPS)

    def origin(self) -> dict:
        return {
            "line": self.mostly("0001", ["0002", "0001*"], 0.3),
            "doser": self.mostly("1", ["01", "2", None], 0.25),
            "time": self.time(),
            "loaded_at": make_timestamp(
                self.pick([0, 1, 86399]), days=self.random.randrange(5)
            ),
        }

    def figure(self, *typical_values: str) -> str | None:
        return self.mostly(self.pick(typical_values), EDGE_CASE_NUMBERS, 0.03)

    def seams(self) -> list[tuple]:
        rows = []
        for _ in range(900):
            run_fields = self.origin() | {
                "program": self.mostly("7", ["07", None]),
                "program_actual": self.figure("20", "20,0"),
                "program_status": self.pick(STATUSES),
            }
            rows += [
                seam(**run_fields, **self.readings(n))
                for n in ("1", self.pick(["2", None]))
            ]
        return rows

    def readings(self, seam_number: str | None) -> dict:
        stable_volume = self.mostly("10", ["9"])
        noisy_volume = self.figure("10", "9,9", "10.1")
        return {
            "seam": seam_number,
            "status": self.pick(STATUSES),
            "set": self.figure("10"),
            "actual": stable_volume if seam_number == "2" else noisy_volume,
            "upper": self.figure("200"),
            "peak": self.figure("170", "200", "200.001"),
            "lower": self.figure("20"),
            "lowest": self.figure("28", "20", "19,999"),
        }

    def number(self) -> str | None:
        edge_cases = [
            None,
            "007",
            " 9 ",
            "1,5",
            "-3",
            "x",
            "9" * 18,
            "9" * 19,
            "5000000",
        ]
        return self.mostly(str(self.random.randrange(150)), edge_cases)

    def message(self) -> tuple:
        return message(
            **self.origin(),
            number=self.number(),
            type=self.pick(TYPES),
            text=self.pick(TEXTS),
            user=self.pick(["op1", " OP1", "system", " ", None]),
        )

    def change(self) -> tuple:
        return change(
            **self.origin(),
            number=self.mostly(self.number(), ["1"], 0.3),
            part=self.mostly("Pump", ["pump", None]),
            parameter=self.mostly("Speed", ["Delay", None]),
            old=self.pick(VALUES),
            new=self.pick(VALUES),
            user=self.pick(["op1", "op2", None]),
            comment=self.pick(COMMENTS),
        )

    def with_reruns(self, rows: list[tuple]) -> list[tuple]:
        """Add duplicate rows and replay one batch twice: once in full, once with an extra row."""
        rows = rows + self.random.sample(rows, len(rows) // 10)
        batch = [
            row[:-1] for row in rows if (row[0], row[-1]) == (rows[0][0], rows[0][-1])
        ]
        replayed_rows = [(*row, make_timestamp(days=20)) for row in batch]
        return (
            rows
            + replayed_rows
            + [(*row, make_timestamp(days=21)) for row in batch + batch[:1]]
        )

    def block(self, cells: tuple) -> str:
        serialized = "".join(f"{cell or ''};" for cell in cells)
        return self.mostly(serialized, [";" * len(cells), " " + ";" * len(cells)], 0.3)

    def flat_log(self, header: str, make_record) -> list[str]:
        def make_line() -> str:
            slots = range(self.pick([1, 2, 3]))
            groups = ((self.mostly("", ["*"]), *make_record()[1:-1]) for _ in slots)
            return "".join(map(self.block, groups)) + self.mostly(
                "", ["tail", ";x;", ";;"], 0.3
            )

        return [
            header * 2,
            *(self.mostly(make_line(), ["", " ", header * 2], 0.2) for _ in range(12)),
        ]

    def production_log(
        self, seams_per_program: list[int], header_prefix: str = ""
    ) -> list[str]:
        header = header_prefix + "".join(
            PROGRAM_HEADER + SEAM_HEADER * n for n in seams_per_program
        )

        def make_line() -> str:
            blocks = (
                [self.block(("x",) * header_prefix.count(";"))] if header_prefix else []
            )
            for n_seams in seams_per_program:
                program = (self.pick(["7", "8\t", ""]), "10", "10", "OK", self.time())
                seams = (
                    tuple(self.readings(str(n)).values()) for n in range(1, n_seams + 1)
                )
                blocks += [self.block(program), *map(self.block, seams)]
            return "".join(blocks[: self.mostly(None, [0, 1, 2], 0.3)])

        return [
            header,
            *(self.mostly(make_line(), [header, "7;10;", "7;10;x"]) for _ in range(14)),
        ]

    def tree(self) -> dict[str, list[str]]:
        def make_malfunction_log() -> list[str]:
            return self.flat_log(MALFUNCTION_HEADER, self.message)

        tree = {}
        for day in (
            "2024-04-01",
            "2024-04-02",
            "2024-04-02-b",
            "2024-04-05",
            "2024-02-30",
        ):
            for folder in (
                "Line0001",
                "Ln +0002 100%",
                "L[*]0003{a,b}",
                "a=\U0001f525_0004%41",
            ):
                layout = self.pick([[2, 1], [2, 1], [0, 3]])
                header_prefix = self.mostly("", ["Carrier;", SEAM_HEADER], 0.3)
                files = {
                    "BALogFile.txt": make_malfunction_log(),
                    "DosKonfigLog #1?.txt": self.flat_log(CONFIG_HEADER, self.change),
                    "MasterPrgLog1.txt": self.production_log(layout, header_prefix),
                }
                files.pop(self.mostly("", list(files), 0.4), None)
                tree |= {
                    f"{day}/{folder}/{name}": lines for name, lines in files.items()
                }
        seam_log = self.production_log([2, 1])
        flat_log = make_malfunction_log()
        line_dir = "2024-04-01/Line0001"
        rolling_lines = [f";{n};t;1;Info;dump;op;" for n in range(9)]
        return tree | {
            **{
                f"{line_dir}/BALogFile.{n}.txt": [
                    flat_log[0],
                    *rolling_lines[n : n + 2],
                ]
                for n in range(8)
            },
            f"{line_dir}/MasterPrgLog.txt": seam_log,
            f"{line_dir}/MasterPrgLog12.a.txt": seam_log,
            f"{line_dir}/MasterPrgLog12.b.txt": [seam_log[0], *reversed(seam_log[1:])],
            f"{line_dir}/Copy of MasterPrgLog1.txt": seam_log[:6],
            f"{line_dir}/MasterPrgLog2.txt": [*seam_log, "7;1;1;OK;t;1;OK;5;"],
            f"{line_dir}/MasterPrgLog3": seam_log,
            f"{line_dir}/a.MasterPrgLog3.txt": seam_log,
            f"{line_dir}/MasterPrgLog4.txt": seam_log[:1],
            f"{line_dir}/MasterPrgLog5.txt": [seam_log[0].lower(), *seam_log[1:]],
            f"{line_dir}/MasterPrgLog6.txt": [
                PROGRAM_HEADER + "Seam number;;",
                *seam_log[1:],
            ],
            f"{line_dir}/MasterPrgLog7.txt": ["\ufeff" + seam_log[0], *seam_log[1:]],
            f"{line_dir}/MasterPrgLog8.txt": [
                "Program number;Seam number;Program number",
                *seam_log[1:],
            ],
            f"{line_dir}/BALogFile.wide.txt": [
                ";a" + MALFUNCTION_HEADER,
                *flat_log[1:],
            ],
            f"{line_dir}/BALogFile.idle.txt": [";a;b;;a;b;", ";;;;;;"],
            f"{line_dir}/BALogFile.one.txt": [";", *flat_log[1:]],
            f"{line_dir}/BALogFile.two.txt": [";;x;", *flat_log[1:]],
            f"{line_dir}/BALogFile.blank.txt": ["", *flat_log],
            f"{line_dir}/BALogFile.zero.txt": [],
            f"{line_dir}/BALogFile.txt.gz": flat_log,
            f"{line_dir}/DosKonfigLog_BALogFile.txt": flat_log,
            f"{line_dir}/_BALogFile.txt": flat_log,
            f"{line_dir}/_a=BALogFile.txt": flat_log,
            f"{line_dir}/balogfile.txt": flat_log,
            f"{line_dir}/deeper/BALogFile.txt": flat_log,
            "2024-04-01/Line0001_BALogFile/MasterPrgLog1.txt": seam_log,
            "2024-04-01/L1/MasterPrgLog": [*seam_log, "7;1;1;OK;t;1;"],
            "2024-04-01/L1/BALogFile.txt": [";;;"],
            "2024-04-01/BALogFile.txt": flat_log,
            ".hidden/Line0001/BALogFile.txt": flat_log,
            "BALogFile.txt": flat_log,
        }

    def reports(self) -> list[tuple]:
        report_lines = [
            *(
                "",
                " ",
                "Number of Empty Programs:\t3",
                "Number of Empty Programs:\t1234567890",
            ),
            *(
                "Number of Malfunction details missing:\t007",
                "Number of Empty Programs:\t3\u0085",
            ),
            "Number of Doser configuration details missing:\t2",
            "Program Details:::\t7;\t:::---9\t\u2028\t:::---4\tempty seams detected",
            "Program Details:::\t\t:::---1\tempty seams detected",
            "Program Details:::\t7;10\t:::---2\tempty seams det",
        ]
        epoch_ms = int(make_timestamp(days=1).timestamp() * 1000)
        file_names = [
            f"{prefix}{suffix}{digits}"
            for prefix in (
                "2024-03-04_Line0001_a_x.txt_",
                "2024-03-04_Line0009_x_",
                "x_",
                "",
            )
            for suffix in ("BALog", "DosLog", "seamLog", "")
            for digits in (epoch_ms, epoch_ms - 1, epoch_ms * 10, 1)
        ]
        return make_landing_line_rows(
            {name: self.random.choices(report_lines, k=4) for name in file_names}
        )
