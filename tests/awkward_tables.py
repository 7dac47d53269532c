"""Small random input tables covering edge cases. All data, including corrupt rows, is synthetic.

Cardinalities are low so that count thresholds are reached. The data is also skewed: one report
id, one case number and one page each account for a large share of their table.
"""

import json
import random
from datetime import date, datetime, timedelta

DRUG_NAMES = [
    *["XYREM", "XYWAV", "WAKIX", "ALPHAZOL", "BETAMIN"] * 4,
    *[
        "xyrem. 500MG",
        ".Sunosi.",
        " XYREM",
        "XYREM,",
        "XYWAV\t10MG",
        "OTHER (wakix) wakix",
    ],
    *[
        "XYREMA",
        "XYRM",
        "ALPHAZL",
        "ALPHAZLO",
        "BETAMON 5",
        "gammide",
        "Écran",
        "薬",
        "",
        ".",
        None,
    ],
]
REACTION_TERMS = [
    *["Nausea", "Headache", "Insomnia", "Rash"] * 3,
    *[
        "NAUSEA",
        " Nausea ",
        "",
        "Ödem",
        "a,b",
        "😀",
        "～",
        "Fall",
        "Cough",
        "Unlisted",
        None,
    ],
]
DATES = [
    *[
        "20190105",
        "20190220",
        "20200229",
        "20200301",
        "20231231",
        "20240101",
        "20251231",
    ]
    * 3,
    *[
        " 20200115 ",
        "20210229",
        "2020115",
        "2020-01-15",
        "19000101",
        "20990101",
        "00000101",
    ],
    *["20200115\n", "\t20200115", "202001", "", None],
]
AGES = [
    *["34", "70"] * 8,
    *[
        "034",
        "0",
        "120",
        "121",
        "44.5",
        "-2.5",
        "1e2",
        " 7 ",
        "+8",
        ".5",
        "5.",
        "1e400",
        "1e-400",
    ],
    *[
        "2147483647",
        "2147483648",
        "0x10",
        "1_000",
        "5d",
        "\t5",
        "٣",
        "NaN",
        "unk",
        "",
        None,
    ],
]
CODES = ["1", "2"] * 5 + ["0", "01", " 1", "", None]
TIMESTAMPS = [
    datetime(2018, 11, 4, 0, 30),
    datetime(2019, 12, 31, 23, 59, 59, 999999),
    datetime(2020, 1, 1),
    datetime(2020, 5, 30, 23),
    datetime(2024, 1, 1),
    datetime(2026, 1, 1),
]
SEARCH_TERMS = ["XYREM", "XYWAV", "WAKIX", "a/b=c%20 {x}*", "007"]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    generator = _TableGenerator(seed)
    return {
        "raw_adverse_events": generator.raw(),
        "response_pages": generator.pages(),
        "archive_files": generator.backups(),
        "safety_reports": generator.corpus(),
        **generator.star(),
        "product_catalog": [
            (9, "Xyrem", "gammide", "A"),
            (3, "XYREM", "GAMMIDE", "B"),
            (4, "XYWAV", None, None),
            (5, "alphazol", "betamin", "C"),
            (6, "BETAMIN", "x", "C"),
            (7, "BETAMEN", "", "C"),
            (8, None, "other", "D"),
            (10, "ÉCRAN", None, "D"),
            (11, "", None, "D"),
        ],
        "reaction_terms": [
            *[(1, "Body", None), (2, "Gut", 1), (3, " nausea", 2), (4, "NAUSEA", 5)],
            *[(5, "Lost", 404), (6, "Rash", 7), (7, "Loop", 8), (8, "Loop again", 6)],
            *[(9, "Fall", 9), (10, "ödem", 6), (11, "Headache", 100), (12, "", 1)],
            *[(100 + level, f"Level {level}", 101 + level) for level in range(19)],
        ],
    }


class _TableGenerator(random.Random):
    def some(self, factory, max_count):
        return [factory() for _ in range(self.randint(0, max_count))]

    def rarely(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.06 else default

    def with_copies(self, rows):
        rows = rows + self.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 3)
        return self.sample(rows, len(rows))

    def report_id(self, count):
        skewed_ids = ["7", str(self.randrange(count)), str(self.randrange(count))]
        return self.rarely(self.choice(skewed_ids), "", None)

    def drug(self):
        manufacturers = self.some(
            lambda: self.choice(["Maker-1", "maker-2", "Ätna", None]), 2
        )
        openfda = {
            "generic_name": manufacturers[::-1],
            "manufacturer_name": manufacturers,
        }
        entry = {
            "medicinalproduct": self.choice(DRUG_NAMES),
            "drugcharacterization": self.choice(CODES),
            "drugindication": self.choice(["Pain", " pain ", "Sleep", "", " ", None]),
            "drugstartdate": self.choice(DATES),
            "openfda": self.rarely(openfda, None),
        }
        return self.rarely(entry, None)

    def document(self, ids):
        def make_reaction():
            term = self.choice(REACTION_TERMS)
            outcome = self.choice([*"123456", "", None])
            return self.rarely(
                {"reactionmeddrapt": term, "reactionoutcome": outcome}, None
            )

        patient = {
            "patientonsetage": self.choice(AGES),
            "patientonsetageunit": self.rarely("801", "802", None),
            "patientsex": self.choice(CODES),
            "narrative": self.choice([None, "", 'said "no"\\\r\nthen left 😀']),
            "drug": self.rarely(self.some(self.drug, 6), None),
            "reaction": self.rarely(self.some(make_reaction, 8), None),
        }
        return {
            "safetyreportid": self.report_id(ids),
            "safetyreportversion": self.choice(
                [1, 1, 2, 10, -1, None, self.randrange(90)]
            ),
            "receivedate": self.choice(DATES),
            "primarysourcecountry": self.choice(["US", "US", "us", "NA", "", None]),
            "serious": self.choice(CODES),
            "senderorganization": self.choice(["One", "one", "Two", "", None]),
            "companynumb": self.rarely(f"C{self.randrange(900)}", "SHARED", "", None),
            "duplicatenumb": self.rarely(
                self.choice([None, [], [f"C{self.randrange(900)}"]]),
                ["", None],
                ["C1", "NOBODY"],
            ),
            "patient": self.rarely(patient, None),
        }

    def irregular_document(self):
        document = self.document(ids=900)
        for name in ("safetyreportid", "receivedate", "serious"):
            if str(document[name]).isdigit():
                document[name] = self.rarely(document[name], int(document[name]))
        patient = document["patient"] or {}
        for name in ("drug", "reaction"):
            entries = patient.get(name) or []
            invalid_entries = ["see text", 5, [{"medicinalproduct": "XYREM"}], {}]
            non_array_entry = {
                "medicinalproduct": "WAKIX",
                "openfda": {"generic_name": "none"},
            }
            entries = self.rarely(
                entries,
                [self.choice(invalid_entries), *entries],
                [non_array_entry, *entries],
            )
            patient[name] = self.rarely(
                entries, non_array_entry, json.dumps(entries), ""
            )
        document["extra"] = self.rarely(1.5, {"a.b": [[True, None], {"": {"Z": []}}]})
        document["patient"] = self.rarely(document["patient"], "unknown", [patient])
        return {name: value for name, value in document.items() if self.random() > 0.02}

    def raw(self):
        texts = [
            json.dumps(self.irregular_document(), ensure_ascii=n % 2)
            for n in range(300)
        ]
        return [
            (text, self.choice(TIMESTAMPS))
            for text in self.with_copies([*texts, "{}", " {\n} "])
        ]

    def results(self, count):
        return [
            self.rarely(self.irregular_document(), None, "{text", 3, [])
            for _ in range(count)
        ]

    def answer(self):
        body = json.dumps(
            {"meta": {"results": [1]}, "results": self.results(self.randint(1, 4))}
        )
        terminal_bodies = [
            '{"results":[]}',
            '{"results":null}',
            '{"results":{"a":1}}',
            '{"results":"[1]"}',
        ]
        corrupt_bodies = [
            body[:-9],
            body + body,
            f"[{body}]",
            "<html>",
            "{'results':[]}",
            "null",
            "",
            None,
        ]
        if self.random() < 0.04:
            return self.choice(
                [(500, body), (429, None), *((200, text) for text in corrupt_bodies)]
            )
        if self.random() < 0.2:
            return self.choice(
                [(404, body), (204, body), *((200, text) for text in terminal_bodies)]
            )
        return 200, body

    def pages(self):
        rows = [
            (pull_id, term, skip, *self.answer(), self.choice(TIMESTAMPS))
            for pull_id in range(16)
            for term in self.sample(SEARCH_TERMS, 3)
            for skip in (0, 100, 200, 300, 50, -100)
            if self.random() < 0.85
        ]
        oversized_body = json.dumps(
            {"results": [{"safetyreportid": i} for i in range(130)]}
        )
        rows += [
            (
                20,
                "XYREM",
                skip,
                500 if skip == 400 else 200,
                oversized_body,
                TIMESTAMPS[0],
            )
            for skip in range(0, 600, 100)
        ]
        rows.append(
            (
                21,
                "LONELY",
                900_000,
                200,
                '{"results":[{"safetyreportid":"x"}]}',
                TIMESTAMPS[0],
            )
        )
        return self.with_copies(rows)

    def backups(self):
        valid = [json.dumps(self.results(count), indent=2) for count in range(14)]
        corrupt = [
            "",
            " \n",
            valid[5][:-3],
            valid[2] + valid[3],
            "{}",
            "null",
            "[1,]",
            "[NaN]",
        ]
        file_names = ["XYREM.json", "a.json.json", "plain", "xjson"]
        return [
            (f"backup/{i}/{self.choice(file_names)}", content, TIMESTAMPS[0])
            for i, content in enumerate(valid + corrupt)
        ]

    def corpus(self):
        documents = [self.document(ids=1500) for _ in range(900)]
        for i in range(40):
            link_fields = {"companynumb": f"L{i}", "duplicatenumb": [f"L{i + 1}"]}
            documents.append(
                {**self.choice(documents), "safetyreportid": f"{i}-c", **link_fields}
            )
        documents.append(
            {**documents[0], "safetyreportid": "hub", "duplicatenumb": ["SHARED"]}
        )
        originals = [
            d for d in documents if len((d["patient"] or {}).get("drug") or []) > 4
        ][:40]
        for i, original in enumerate(originals * 2):
            patient = {
                **original["patient"],
                "drug": [*original["patient"]["drug"], self.drug()],
            }
            documents.append(
                {**original, "safetyreportid": f"{i}-d", "patient": patient}
            )
        self.shuffle(documents)
        return [
            {
                **document,
                "record_id": 2**40 - 3 * i,
                "published_at": self.choice(TIMESTAMPS),
            }
            for i, document in enumerate(documents)
        ]

    def star(self):
        drugs = [
            *[
                (1, "XYREM", "g", "m"),
                (2, "XYWAV", None, None),
                (2**40, "WAKIX", "g", ""),
            ],
            *[(4, "xyrem", "g", "m"), (5, None, "g", "m"), (None, "SUNOSI", "g", "m")],
            *[(6, "TWIN", "g", "m"), (6, "XYWAV", "h", "m"), (5, "SINGLE", "g", "m")],
        ]

        def make_report():
            day = date(2019, 12, 30) + timedelta(days=self.choice([0, 1, 2, 400]))
            return (
                self.rarely(str(self.randrange(400)), "7", "", None),
                self.rarely(day, None),
                self.rarely(day.year, 999, None),
                self.choice(["US", "", None]),
                self.choice(["Serious", "Serious", "Non-serious", "Unknown", None]),
                self.choice([-1, 0, 17, 18, 44, 45, 64, 65, 120, 121, None]),
                self.choice(["Male", "Female", "Unknown", None]),
            )

        def make_reaction():
            return (
                self.rarely(self.randrange(4000), 0, None),
                self.report_id(400),
                self.rarely(self.choice([1, 1, 2, 2**40, 4, 5, 6]), 99, None),
                self.choice(REACTION_TERMS),
                self.choice(["Pain", " pain ", "Sleep", "", " ", None]),
            )

        return {
            "staged_drugs": self.with_copies(drugs),
            "staged_reports": self.with_copies([make_report() for _ in range(300)]),
            "staged_reactions": self.with_copies(
                [make_reaction() for _ in range(1200)]
            ),
        }
