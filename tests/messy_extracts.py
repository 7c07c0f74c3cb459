"""Synthetic test extracts, deliberately far more corrupted than any real delivery.

IDs, timestamps and amounts are sampled from small pools so that duplicates, ties and boundary values
are common. The data is skewed: one patient, one claim and one timestamp each cover about a third of their table.
"""

import random
from datetime import timedelta

from tests.support import utc

_MISSING = [None, None, "", "NA", "N/A", "null", "NaN", "#N/A N/A", "<NA>", "-1.#IND"]
_BAD_TIMES = [
    "2025-02-30",
    "0000-00-00",
    "0000-01-01",
    "2025",
    "2025-1-2",
    " 2025-01-02",
    "2025-01-02T10:00",
    "2025-01-02T24:00:00",
    "2025-01-02Z",
    "2025-01-02T10:00:00.1234567Z",
    "2025-01-02T10:00:00Z\n",
    "03/14/2022",
]
_EDGE_CASE_AMOUNTS = [
    "$5.00",
    "5,00",
    "5d",
    "inf",
    "-",
    ".",
    "1e",
    "0x10",
    " 7.25 ",
    "+3",
    ".5",
    "5.",
    "1.2E+02",
    "-0.00",
]
_HIGH_PRECISION_AMOUNTS = [
    "0.1",
    "0.2",
    "-0.3",
    "0.00005",
    "123.45675",
    "-2.00015",
    "0.00004",
    "98765432.1099",
]
_NAMES = [
    "o'brien",
    "O'BRIEN ",
    "mary-jane",
    "ana maria",
    "li2wei",
    "ÉLVARA",
    "élvara",
    "d’nev",
    "ЗАРВИНА",
    "岚芷x",
]
_TEXTS = [
    "Patient-initiated visit",
    "Patient-initiated visit",
    "patient-initiated visit ",
    "Planned Hospitalization, acute",
    'Rehospitalization after "fall"',
    "hospitalisation\nor HOSPITALIZATON",
    "hospital\r\nvisit; hospitality",
    'ends in a backslash \\"\\',
    " # padded 😀 ",
    "word " * 2_000 + "Hospitalizations",
]


class _ExtractGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        start = utc("2024-11-01T00:00:00")
        self.instants = [
            start + timedelta(hours=self.random.randrange(0, 460 * 24, 6))
            for _ in range(70)
        ]
        self.instants += [
            utc("2026-01-01T00:00:00"),
            utc("2025-12-31T23:59:59.999999"),
            utc("2025-03-09T10:30:00"),
        ]

    def dirty(self, value, bad_values=(), corruption_rate=0.05):
        return (
            self.random.choice([*_MISSING, *bad_values])
            if self.random.random() < corruption_rate
            else value
        )

    def one_of(self, values):
        return self.dirty(self.random.choice(values))

    def key(self, prefix, cardinality, hot=0.0):
        return self.dirty(
            f"{prefix}{0 if self.random.random() < hot else self.random.randrange(cardinality)}"
        )

    def instant(self):
        base_ts = (
            self.instants[0]
            if self.random.random() < 0.3
            else self.random.choice(self.instants)
        )
        return base_ts + self.random.choice(
            [timedelta(0)] * 5 + [timedelta(microseconds=1), timedelta(days=30)]
        )

    def time(self, timestamp):
        naive_ts = timestamp.replace(tzinfo=None)
        format_variants = [
            f"{naive_ts.isoformat()}Z",
            naive_ts.isoformat(" "),
            f"{(naive_ts - timedelta(hours=3)).isoformat()}-03:00",
            f"{(naive_ts + timedelta(minutes=330)).isoformat()}+05:30",
            naive_ts.date().isoformat(),
        ]
        return self.dirty(self.random.choice(format_variants), _BAD_TIMES, 0.08)

    def amount(self):
        pool = self.random.choice(
            [["10", "10.00", "25.5", "40"]] * 6
            + [_HIGH_PRECISION_AMOUNTS, ["-10", "0", "900"]]
        )
        return self.dirty(self.random.choice(pool), _EDGE_CASE_AMOUNTS, 0.15)

    def patient(self):
        birthdate = self.random.choice(
            [
                "1980-06-15",
                "1980-06-15T00:00:00Z",
                "2025-01-01",
                "1890-01-01",
                "2030-05-05",
            ]
        )
        return {
            "id": self.key("p", 40),
            "birthdate": self.dirty(birthdate, _BAD_TIMES, 0.15),
            "first": self.one_of(_NAMES),
            "last": self.one_of(_NAMES[:3]),
            "gender": self.one_of(["M", "M", "F", "O", "m", " F", "Male"]),
            "card_no": self.key("card", 200),
            "address": self.one_of(_TEXTS[3:9]),
            "city": self.one_of(["Alpha", "Beta"]),
            "zip": self.one_of(["00703", "12345"]),
            "income": self.one_of(["1", "9223372036854775808"]),
        }

    def encounter(self):
        start = self.instant()
        duration = timedelta(
            hours=self.random.choice([0, 0.5, 6, 24, 30, 400, 9_000, -5])
        )
        stop = self.random.choice(
            [self.time(start + duration)] * 12
            + [self.time(self.instant()), "9999-12-31"]
        )
        return {
            "id": self.key("e", 500),
            "start": self.time(start),
            "stop": stop,
            "patient": self.key("p", 45, hot=0.33),
            "provider": self.key("d", 25, hot=0.33),
            "payer": self.key("y", 7, hot=0.33),
            "encounterclass": self.one_of(
                [
                    "inpatient",
                    "Inpatient",
                    "outpatient",
                    "emergency",
                    "emergency ",
                    "a/b=c",
                ]
            ),
            "description": self.one_of(_TEXTS),
            "total_claim_cost": self.amount(),
            "payer_coverage": self.amount(),
        }

    def claim(self):
        return {
            "id": self.key("c", 150),
            "patientid": self.key("p", 45, hot=0.33),
            "providerid": self.key("d", 8),
            "servicedate": self.time(self.instant()),
            "lastbilleddatep": self.time(self.instant()),
            **{
                name: self.amount()
                for name in ("outstanding1", "outstanding2", "outstandingp")
            },
        }

    def posting(self):
        return {
            "chargeid": self.key("t", 900),
            "claimid": self.key("c", 160, hot=0.33),
            "patientid": self.key("p", 45, hot=0.33),
            "providerid": self.key("d", 4),
            "fromdate": self.time(self.instant()),
            "type": self.one_of(
                ["CHARGE"] * 4
                + ["charge", "CHARGE ", "PAYMENT", "TransferIn", "TRANSFEROUT"]
            ),
            **{name: self.amount() for name in ("amount", "payments", "outstanding")},
            "procedurecode": self.one_of(["703"] * 9 + ["00703"] * 4 + ["1", "2", "3"]),
            "notes": self.random.choice([None] * 30 + _TEXTS),
        }

    def table(self, row_factory, num_rows, copies_of_one=0):
        rows = [row_factory() for _ in range(num_rows)]
        rows += (
            self.random.choices(rows, k=num_rows // 10)
            + [rows[0]] * copies_of_one
            + [{}]
        )
        self.random.shuffle(rows)
        return rows


CLINIC_FILES = [
    "",
    "\ufeff",
    "\n\r\n",
    "id,start\n",
    '\ufeff"ID", Start ,Total Claim Cost,Encounter Class,id\r\n1,2025-01-01,5,x,other\r\n\r\n2\r\n',
    'patient,id,description\np1,e1,"a, ""b""\r\nc\\"\n\n \n"",NA,\np1,e1,5\'11" tall',
    "\n\nid,start,patient\ne9,2025-05-05,p9\ne9,2025-05-05,p9",
    "id,start\n1,2\n3,4,\n",
    'id,start\n1,2\n3,"stopp',
    'id,"sta""',
    'id,,encounter_id,room\n"a"b,1,2,3\n',
    "id,description\n" + '1,"' + 'long ""text"", ' * 3_000 + '"\n' + "2,x\n" * 3_000,
]


def make_messy_extracts(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all eight tables as lists of row dicts."""
    generator = _ExtractGenerator(seed)
    received_times = [utc("2026-01-02T00:00:00"), utc("2026-01-03T00:00:00")]
    updates = [
        {
            **generator.encounter(),
            "id": generator.key("e", 60),
            "update_id": update_id,
            "received_at": generator.random.choice(received_times),
        }
        for update_id in range(90)
    ]
    return {
        "patients": generator.table(generator.patient, 50, copies_of_one=9),
        "patients_next": generator.table(generator.patient, 50, copies_of_one=9),
        "payers": generator.table(
            lambda: {
                "id": generator.key("y", 6),
                "name": generator.one_of(['A, "B"', "C ", "c"]),
            },
            8,
        ),
        "encounters": generator.table(generator.encounter, 400, copies_of_one=40),
        "claims": generator.table(generator.claim, 300, copies_of_one=40),
        "claims_transactions": generator.table(
            generator.posting, 900, copies_of_one=100
        ),
        "encounter_updates": updates + updates[:10],
        "encounter_files": [
            {
                "file_id": file_id,
                "file_name": f"site{file_id % 5}.csv",
                "received_at": received_times[0],
                "content": content,
            }
            for file_id, content in enumerate(CLINIC_FILES)
        ],
    }
