"""Generators for small test tables dominated by edge cases.

Values are sampled from short lists, so nulls, duplicate keys, conflicting rows, orphaned foreign
keys and boundary values occur in every combination. All names, numbers and defects are synthetic.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.drop_files import build_transaction_file, workbook
from tests.support import feb

NIGHTS = [feb(26), feb(27), feb(28), feb(29), date(2024, 3, 1)]
CLEAN_NIGHTS = NIGHTS[1::2]
INBOX_NIGHTS = {NIGHTS[0]: date(2024, 3, 4), NIGHTS[1]: date(2024, 3, 5)}
HOT_CARD = "card 0"
OVERLONG_TEXT = "я" * 51

CARDS = [f"card {n}" for n in range(16)]
ACCOUNTS = [f"00{n}" for n in range(14)]
CLIENTS = [f"0{n}" for n in range(20)]
PASSPORTS = [f"00{n:02} 000001" for n in range(40)]
TERMINALS = [f"T{n}" for n in range(9)]
EXPIRY_DATES = [
    None,
    *map(feb, (19, 22, 24, 25, 26, 28)),
    date(2024, 3, 26),
    date(2024, 3, 27),
    date.max,
]
# The last value falls in the daylight saving gap of the test session's time zone.
TIMESTAMPS = [
    None,
    datetime(2020, 1, 1),
    feb(1, "23:59:59"),
    datetime(2023, 3, 12, 2, 30),
]
OFFICE_FOLDERS = ["", "north [1]/", "south+east/50% desk/", "_x/", "k=v/.y/archive/"]


class RandomDataGenerator(random.Random):
    def one(self, *values):
        return self.choice(values)

    def mostly(self, default, *rare_values):
        return self.choice(rare_values) if self.random() < 0.12 else default

    def moment(self, day: date) -> datetime:
        """Return a timestamp near midnight or noon, offset to hit the jobs' time thresholds."""
        offset = self.one(0, 0, 43200) + self.one(
            -3600, -1200, -240, -120, 0, 0, 120, 240, 3600
        )
        return datetime(*day.timetuple()[:3]) + timedelta(
            seconds=offset + self.one(0, 0, 0, 1, -1)
        )

    def transaction(self, trans_id: str | None, day: date) -> dict:
        card = self.one(HOT_CARD, self.choice(CARDS))
        return {
            "trans_id": trans_id,
            "trans_date": self.mostly(
                self.moment(day), None, datetime(2000, 1, 1), TIMESTAMPS[-1]
            ),
            "amt": self.mostly(
                Decimal(self.one("5", "12.5", "99999.999", "-0.001", "700")), None
            ),
            "card_num": self.mostly(card, None, f"{card}  ", f" {card}", "", "unknown"),
            "oper_type": self.mostly(self.one("PAYMENT", "WITHDRAW"), None, "Payment"),
            "oper_result": self.mostly(
                self.one("SUCCESS", "REJECT"), None, "success", 'a;"b"'
            ),
            "terminal": self.mostly(self.choice(TERMINALS), None, "unknown", "t1"),
        }

    def as_delivered(self, row: dict, night: date) -> dict:
        timestamp, amount = (
            row[name] and str(row[name]) for name in ("trans_date", "amt")
        )
        comma_amount = amount and amount.replace(".", ",")
        raw_row = row | {
            "trans_date": timestamp
            and self.mostly(timestamp, timestamp.replace(" 0", " "), f" {timestamp} "),
            "amt": amount
            and self.mostly(comma_amount, amount, f"{amount} ", "+0,0005"),
            "file_dt": night,
        }
        return self.spoil(
            raw_row, night, ["trans_id", "trans_date", "amt", "card_num", "terminal"]
        )

    def spoil(self, row: dict, night: date | None, columns: list[str]) -> dict:
        if night in CLEAN_NIGHTS or self.random() > 0.1:
            return row
        return row | {self.choice(columns): OVERLONG_TEXT for _ in range(2)}

    def stamps(self, fractional_seconds: bool) -> dict:
        micros = timedelta(
            microseconds=self.one(0, 499_999, 500_000) if fractional_seconds else 0
        )
        timestamps = {
            name: self.choice(TIMESTAMPS) for name in ("create_dt", "update_dt")
        }
        return {
            name: timestamp and timestamp + micros
            for name, timestamp in timestamps.items()
        }

    def card(self) -> dict:
        card_num = self.mostly(self.choice(CARDS).ljust(self.one(0, 20, 30)), None, " ")
        return {
            "card_num": card_num,
            "account_num": self.mostly(self.choice(ACCOUNTS), None, "none"),
        }

    def account(self) -> dict:
        return {
            "account_num": self.mostly(self.choice(ACCOUNTS), None, "001 "),
            "valid_to": self.choice(EXPIRY_DATES),
            "client": self.mostly(self.choice(CLIENTS), None, "nobody"),
        }

    def client(self) -> dict:
        phone = f"+0 {self.randrange(40)}"
        return {
            "client_id": self.mostly(self.choice(CLIENTS), None, ""),
            "last_name": self.mostly(
                self.one("Тумвелов", "ТУМВЕЛОВА", "Тувелов", "Нох"), None, ""
            ),
            "first_name": self.mostly(self.one("Пэлий", "Пэлия"), None, "Пэлий "),
            "patronymic": self.mostly("Оскович", None, ""),
            "date_of_birth": self.mostly(
                self.one(date(1950, 1, 1), date(1990, 6, 1)), None
            ),
            "passport_num": self.mostly(self.choice(PASSPORTS), None, "", " ", phone),
            "passport_valid_to": self.choice(EXPIRY_DATES),
            "phone": self.mostly(phone, None, "", "+0 000 000 00 00"),
        }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = RandomDataGenerator(seed)
    tables = _generate_facts(rng) | _generate_dimensions(rng)
    tables |= _generate_drop_tables(rng, tables["fact_transactions"])
    return tables | {"inbox_files": _generate_inbox_files(rng, tables)}


def _generate_facts(rng: RandomDataGenerator) -> dict[str, list[dict]]:
    days = list(map(feb, (11, 12, 15, 19, 22, 24, 25, 26)))
    fact_rows = [
        rng.transaction(f"0{rng.randrange(900)}", rng.choice(days)) for _ in range(400)
    ]
    for run in range(12):
        start = rng.moment(rng.choice(days))
        step = timedelta(seconds=rng.one(0, 400, 401))
        for index, result in enumerate(["REJECT"] * 3 + ["SUCCESS"]):
            attempt = {
                "card_num": CARDS[run],
                "amt": Decimal(9 - index),
                "oper_result": result,
            }
            attempt |= {
                "trans_id": f"run{run}.{index}",
                "trans_date": start + index * step,
            }
            fact_rows.append(attempt)
    blacklist = [
        {
            "passport_num": rng.mostly(rng.choice(PASSPORTS[:14]), None),
            "entry_dt": rng.choice(EXPIRY_DATES),
        }
        for _ in range(25)
    ]
    blacklist += [
        {"passport_num": p.replace(" ", ""), "entry_dt": feb(20)}
        for p in PASSPORTS[::3]
    ]
    return {
        "fact_transactions": fact_rows + fact_rows[::9],
        "fact_blacklist": blacklist,
    }


def _generate_dimensions(rng: RandomDataGenerator) -> dict[str, list[dict]]:
    tables = {}
    for name, make_row in (
        ("cards", rng.card),
        ("accounts", rng.account),
        ("clients", rng.client),
    ):
        existing = [make_row() | rng.stamps(False) for _ in range(30)]
        incoming = [
            row | rng.stamps(True)
            for row in existing[:15] + [make_row() for _ in range(15)]
        ]
        incoming = [rng.spoil(row, None, [next(iter(row))]) for row in incoming]
        tables[f"dim_{name}"] = existing + existing[:2]
        tables[f"bank_{name}"] = [
            row | {"account": row.get("account_num")} for row in incoming * 2
        ]
    return tables


def _generate_drop_tables(
    rng: RandomDataGenerator, fact_rows: list[dict]
) -> dict[str, list[dict]]:
    transactions = []
    terminals = []
    blacklist = []
    sent = fact_rows[:40]
    for night in NIGHTS:
        for _ in range(70):
            trans_id = rng.mostly(
                str(rng.randrange(600)), None, rng.choice(sent)["trans_id"]
            )
            sent.append(
                rng.transaction(trans_id, night - timedelta(rng.one(0, 0, 1, 3, 4, -1)))
            )
            transactions.append(
                rng.as_delivered(rng.mostly(sent[-1], rng.choice(sent)), night)
            )
        for _ in range(12):
            terminal = {
                "terminal_id": rng.mostly(rng.choice(TERMINALS), None),
                "terminal_type": rng.mostly("POS", None, "ATM"),
                "terminal_city": rng.one(
                    "Оскград", "Оскград", "ОСКГРАД", "Нохинск", None
                ),
                "terminal_address": rng.mostly("д. 1", None, "д. 1 ", "<2> & 3"),
                "file_dt": night,
            }
            terminals.append(rng.spoil(terminal, night, ["terminal_city"]))
            entry = {
                "entry_dt": rng.mostly(
                    night - timedelta(rng.one(0, 0, 1, 4, -1)), None
                ),
                "passport_num": rng.mostly(rng.choice(PASSPORTS), None),
                "file_dt": night,
            }
            blacklist.append(rng.spoil(entry, night, ["passport_num"]))
    # Add two nights that each contain only a single invalid row.
    malformed_row = {"trans_id": "last", "amt": "NaN", "file_dt": date(2024, 3, 2)}
    undated_row = {"passport_num": PASSPORTS[0], "file_dt": date(2024, 3, 3)}
    return {
        "drop_transactions": transactions + transactions[::15] + [malformed_row],
        "drop_terminals": terminals + terminals[::9],
        "drop_blacklist": blacklist + [undated_row],
    }


def _generate_inbox_files(
    rng: RandomDataGenerator, tables: dict[str, list[dict]]
) -> list[dict]:
    def get_row_values(
        table: str, source_night: date, target_night: date
    ) -> list[list]:
        rows = (row for row in tables[table] if row["file_dt"] == source_night)
        return [
            [target_night if v == source_night else v for v in row.values()][:-1]
            for row in rows
        ]

    files = {}
    for source_night, target_night in INBOX_NIGHTS.items():
        for office_index, office in enumerate(OFFICE_FOLDERS):
            transactions, terminals, blacklist = (
                get_row_values(f"drop_{name}", source_night, target_night)[
                    office_index :: len(OFFICE_FOLDERS)
                ]
                for name in ("transactions", "terminals", "blacklist")
            )
            transactions += [["short"], list("12345678"), []]
            date_suffix = f"{target_night:%d%m%Y}"
            files[f"{office}transactions_{date_suffix}.txt"] = build_transaction_file(
                transactions
            )
            files[f"{office}terminals_{date_suffix}.xlsx"] = workbook(
                "terminals", terminals
            )
            files[f"{office}passport_blacklist_{date_suffix}.xlsx"] = workbook(
                "blacklist", blacklist
            )
    valid_workbook = files["terminals_04032024.xlsx"]
    files |= {
        "west/terminals_04032024.xlsx": valid_workbook[:200],
        "west/passport_blacklist_04032024.xlsx": valid_workbook,
        "west/passport_blacklist_06032024.xlsx": b"",
        "west/terminals_31022024.xlsx": valid_workbook,
        "west/Terminals_01032024.xlsx": valid_workbook,
        "west/~$terminals_01032024.xlsx": b"lock",
        "west/transactions_04032024.txt.part": files["transactions_04032024.txt"],
    }
    return [
        {
            "path": path,
            "content": content,
            "modified_at": datetime(2024, 3, 6, rng.randrange(24)),
        }
        for path, content in files.items()
    ]
