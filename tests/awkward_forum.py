"""Generate a small synthetic forum dataset that covers the edge cases allowed in the inputs.

It includes negative and very large ids, skewed keys, orphaned foreign keys, deep and cyclic
threads, unusual text, duplicate and out-of-order events, and integers in various string formats.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

NAMES = ["Ari", "ari", "Ari ", "", "NULL", "O'Neil", "%", "Zoë", "Zoë", "7", "x" * 256]
TEXTS = [
    "",
    " ",
    "NULL",
    "a\tb\nc",
    "\\\"'",
    "\U0001f331" * 255,
    "Why? " * 205,
    "Kİ",
    "07",
]
UNPARSABLE_INTEGERS = [
    "",
    "n/a",
    "2.0",
    "1e3",
    "9223372036854775808",
    "７",
    "7\n",
    "\t7",
    "+",
    "- 7",
]
EDGE_TABLES = ["question_likes", "question_followers"]
OTHER_TABLES = ["users", "tags", "Question_Likes"]
START = datetime(2025, 3, 3, tzinfo=timezone.utc)


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Return the rows of every table and feed, keyed by name."""
    generator = _ForumGenerator(seed)
    tables = generator.tables()
    feeds = (
        generator.save_logs(tables)
        | generator.loads(tables)
        | {"lookup_calls": generator.lookups(tables)}
    )
    return tables | {name: generator.delivered(rows) for name, rows in feeds.items()}


class _ForumGenerator(random.Random):
    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self.user_ids = self.ids(40)
        self.question_ids = self.ids(50)

    def ids(self, count: int) -> list[int]:
        large_ids = self.sample(range(2**60, 2**60 + 9), 3)
        return self.sample(range(-3, 2 * count), count - 3) + large_ids

    def key(self, ids: list[int]) -> int:
        """Pick a skewed foreign key: the first id a third of the time, rarely a possible orphan."""
        return self.choices(
            [ids[0], self.choice(ids), self.randint(-9, 9)], [6, 11, 1]
        )[0]

    def user(self) -> int:
        return self.key(self.user_ids)

    def question(self) -> int:
        return self.key(self.question_ids)

    def or_null(self, value, null_rate: float = 0.06):
        return None if self.random() < null_rate else value

    def spelled(self, number: int | None, unreadable: float = 0.02) -> str | None:
        if self.random() < unreadable:
            return self.choice(UNPARSABLE_INTEGERS)
        number_format = self.choice(["{}", " {} ", "{:+}", "{:03}"])
        return None if number is None else number_format.format(number)

    def delivered(self, rows: list[tuple]) -> list[tuple]:
        """Simulate at-least-once delivery: assign sparse positions, add duplicates and shuffle."""
        positions = sorted(self.sample(range(-(2**62), 2**62 - 1), len(rows)))
        events = [(position, *row) for position, row in zip(positions, rows)]
        events += self.choices(events, k=len(rows) // 8) + [events[0]] * 20
        self.shuffle(events)
        return events

    def tables(self) -> dict[str, list[tuple]]:
        likes = [(self.user(), self.question()) for _ in range(500)]
        for i, user_id in enumerate(self.user_ids[-5:]):
            likes = [like for like in likes if like[0] != user_id]
            likes += [
                (user_id, question_id)
                for question_id in self.question_ids[: 12 + max(i - 1, 0)]
            ]
        return {
            "users": [
                (row_id, self.choice(NAMES), self.choice(NAMES))
                for row_id in self.user_ids
            ],
            "questions": [
                (row_id, *self.choices(TEXTS, k=2), self.user())
                for row_id in self.question_ids
            ],
            "question_followers": [
                (row_id, self.question(), self.user()) for row_id in self.ids(150)
            ],
            "replies": self.replies(),
            "question_likes": [
                (row_id, *like) for row_id, like in zip(self.ids(len(likes)), likes)
            ],
        }

    def replies(self) -> list[tuple]:
        ids = self.ids(220)
        hot_question_id = self.question_ids[0]
        foreign_keys = {
            ids[i]: (ids[i - 1] if i else None, hot_question_id) for i in range(20)
        }
        for cycle in (ids[20:21], ids[21:23], ids[23:30]):
            foreign_keys |= {
                row_id: (cycle[i - 1], hot_question_id)
                for i, row_id in enumerate(cycle)
            }
        foreign_keys |= {
            ids[30]: (ids[31], hot_question_id),
            ids[31]: (ids[30], self.question_ids[1]),
        }
        for reply_id in ids[32:]:
            parent_id = self.or_null(self.key(list(foreign_keys)), 0.3)
            inherits_question = parent_id in foreign_keys and self.random() < 0.9
            foreign_keys[reply_id] = (
                parent_id,
                foreign_keys[parent_id][1] if inherits_question else self.question(),
            )
        return [
            (row_id, self.choice(TEXTS), *keys, self.user())
            for row_id, keys in foreign_keys.items()
        ]

    def save_logs(self, tables) -> dict[str, list[tuple]]:
        def generate_save(table: str) -> tuple:
            ids = [row[0] for row in tables[table]]
            target_id = self.choice(
                [None, None, self.key(ids), max(ids) + self.randint(1, 25)]
            )
            values = [self.or_null(value) for value in self.choice(tables[table])[1:]]
            time_offset = timedelta(
                minutes=30 * self.randrange(90), microseconds=self.choice([0, 0, 1])
            )
            return (self.or_null(START + time_offset), target_id, *values)

        def generate_edge_save() -> tuple:
            table = self.choice(EDGE_TABLES)
            target_table = table if self.random() < 0.9 else self.choice(OTHER_TABLES)
            saved_at, target_id, *_ = generate_save(table)
            return (
                saved_at,
                target_table,
                target_id,
                self.or_null(self.user()),
                self.or_null(self.question()),
            )

        return {
            "user_saves": [generate_save("users") for _ in range(60)],
            "question_saves": [generate_save("questions") for _ in range(60)],
            "reply_saves": [generate_save("replies") for _ in range(80)],
            "edge_saves": [generate_edge_save() for _ in range(300)],
        }

    def loads(self, tables) -> dict[str, list[tuple]]:
        def generate_import_row(index: int) -> tuple:
            table = self.choice(list(tables))
            values = self.choice(tables[table])[1:]
            fields = [
                value if isinstance(value, str) else self.spelled(value)
                for value in values
            ]
            if table == "questions":
                fields[2] = self.choice([*NAMES, "Nobody"])
            fields = [self.or_null(field, 0.02) for field in fields]
            fields = self.choices(
                [fields, fields[:-1], [*fields, "1"], None], [60, 1, 1, 1]
            )[0]
            return index // 12, table if self.random() < 0.97 else "tags", fields

        def generate_raw_reply(index: int) -> tuple:
            existing_id, body, *keys = self.choice(tables["replies"])
            reply_id = self.choices(
                [None, 2**61 + self.randrange(900), existing_id], [10, 10, 1]
            )[0]
            raw_keys = [self.or_null(self.spelled(key), 0.01) for key in keys]
            return (
                index // 3,
                self.spelled(reply_id),
                self.or_null(body, 0.02),
                *raw_keys,
            )

        return {
            "import_rows": [generate_import_row(i) for i in range(300)],
            "raw_replies": [generate_raw_reply(i) for i in range(150)],
        }

    def lookups(self, tables) -> list[tuple]:
        user_finders = "find_questions_by_author find_replies_by_user"
        user_finders += " questions_followed_by_user questions_liked_by_user"
        question_finders = (
            "find_replies_by_question followers_of_question likers_of_question"
        )
        finders = [
            *user_finders.split(),
            *question_finders.split(),
            "find_users_by_name",
        ]
        finders += ["find_by_id"] * 3 + ["find_by_column"] * 20
        columns = "id fname lname title body author_id parent_id question_id user_id ID".split()

        def generate_lookup_call() -> tuple:
            raw_id = self.spelled(
                self.choice([self.user(), self.question()]), unreadable=0.2
            )
            arguments = (
                self.user(),
                self.question(),
                self.choice([*tables, "tags"]),
                self.choice(columns),
                self.choice([raw_id, self.choice(NAMES + TEXTS)]),
                *self.choice(tables["users"])[1:],
            )
            return (self.choice(finders), *(self.or_null(arg) for arg in arguments))

        return [generate_lookup_call() for _ in range(600)]
