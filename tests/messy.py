"""Generate a small random catalogue with far more data quality issues than a real one.

All data is synthetic, including the names, email addresses, identity numbers and deliberately
malformed response bodies. Values have low cardinality so that ties and key collisions are common.
"""

from __future__ import annotations

import json
import random
from datetime import date, timedelta

from courselake.normalise import details, listings
from courselake.schemas import (
    ADDRESS,
    AREA,
    AREA_TEXT,
    LANGUAGE,
    MODE,
    REF,
    ROLE,
    RUN,
    ACCESSED_AT,
    TAG,
)
from tests.support import at

ROLES = ["Analyst", "analyst", "Baker", "Clerk", "Diver", "Éditeur", "Fitter", "Guard"]
WORDS = "Data analytics CAFÉ hygiene fire rescue permit team leadership <li>plan</li> 2025 x_y".split()
POSTAL_CODES = [f"{code:06d}" for code in range(120, 150)]
BAD_NUMBERS = [
    "nan",
    "NaN",
    "Infinity",
    "1e999",
    "1,200.00",
    "None",
    " ",
    "1d",
    "0x10",
    "7\n",
    "１２",
    "-",
    ".",
]
BAD_DATES = [
    "TBA",
    "2025-02-30",
    "20250230",
    "2025-6-1",
    "2025",
    "15/03/2025",
    "20250601T00",
    "0000-01-01",
    " ",
]
BAD_BODIES = [
    None,
    "",
    "<html></html>",
    "[]",
    "{}",
    "null",
    '{"data": {"course',
    '{"data": 1, "data": 2}',
    "{} {}",
]


class _Generator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def blankable(self, value: object, probability: float = 0.08) -> object:
        return self.pick([None, ""]) if self.chance(probability) else value

    def one_of(self, *values: str) -> object:
        return self.blankable(self.pick(values))

    def numbered(self, prefix: str, cardinality: int) -> object:
        return self.blankable(f"{prefix}{self.random.randrange(cardinality)}")

    def reference(self, cardinality: int = 64) -> object:
        return self.numbered("CRS-202", cardinality) if self.chance(0.9) else "CRS-2021"

    def stamp(self):
        return at(
            self.pick([0, 30, 31, 100, 151]),
            self.pick([0, 0, 0, 1, 3599, 3600, 86399.5]),
        )

    def number(self, max_value: int) -> object:
        value = self.random.randint(0, max_value)
        variants = [
            f"{value}",
            f"{value}",
            f"{value}.0",
            f" {value}.5 ",
            f"+{value}",
            f"{value}e-1",
            f"-{value}",
        ]
        return self.blankable(self.pick(BAD_NUMBERS if self.chance(0.08) else variants))

    def day(self, offset_days: int) -> object:
        value = date(2025, 6, 30) + timedelta(offset_days)
        variants = [
            f"{value}",
            f"{value:%Y%m%d}",
            f"{value}T23:30:00-08:00",
            f" {value} noon",
            f" {value:%Y%m%d} ",
        ]
        return self.blankable(
            self.pick(BAD_DATES if self.chance(0.05) else variants), 0.04
        )

    def text(self) -> object:
        return self.blankable(
            " ".join(self.random.choices(WORDS, k=self.random.randint(1, 6)))
        )

    def course(self) -> dict:
        provider = min(self.random.randrange(14), self.random.randrange(14))
        return {
            "course_uuid": self.one_of("g-1", "g-2"),
            REF: self.reference(60),
            "course_created_date": self.day(-self.random.randrange(900)),
            "course_nearest_start_date": self.day(3),
            "course_funding_method": self.one_of("Subsidised", "Self-funded"),
            "quality_count_respondents": self.number(40),
            "quality_rating_out_of_5": self.number(5),
            "course_title": self.one_of("Intro", "Intro", "intro "),
            "course_duration": self.one_of("1-2 days", "3-5 days"),
            "course_fees": self.number(self.pick([9, 9, 9, 9, 90000])),
            "training_partner_name": self.one_of(
                f"École {provider}", f" ÉCOLE \u00a0{provider}", "Old Name"
            ),
            "training_partner_uen": self.blankable(f"U{provider}"),
            "training_partner_course_reference": self.one_of("X"),
        }

    def detail(self) -> dict:
        return {
            REF: self.reference(),
            **{
                name: self.text()
                for name in ("course_title", "course_objective", "course_content")
            },
            "entry_requirement": self.one_of("NIL"),
            "training_days": self.number(3),
            "training_duration_hours": self.number(12),
            "count_attendees": self.number(200),
            "qualification_attained_id": self.one_of("Q1", " "),
            "qualification_attained_name": self.one_of("Certificate"),
        }

    def run(self) -> dict:
        start_offset = self.random.randint(-12, 12) - self.pick([0, 0, 0, 45, 100, 365])
        floor, unit = self.pick([("1", "23"), ("12", "3")])
        postal_code = self.pick(
            [
                self.pick(POSTAL_CODES),
                POSTAL_CODES[0],
                self.pick(["121", "9", "12x", "777777"]),
            ]
        )
        address = (
            ["1", "Example Road", floor, unit, "Hub", postal_code, "A"]
            if self.chance(0.9)
            else [""] * 7
        )
        return {
            REF: self.reference(),
            RUN: self.numbered("", 150),
            "course_run_start_date": self.day(start_offset),
            "course_run_end_date": self.day(
                start_offset + self.pick([0, 0, 1, 1, 2, 3, 4, -1, 27000])
            ),
            "registration_start_date": self.day(start_offset - self.pick([1, 9, 30])),
            "registration_end_date": self.day(start_offset - self.pick([-3, 0, 1, 2])),
            "course_run_training_mode": self.one_of("Classroom", "Online"),
            "course_intake_size": self.number(30),
            **{
                column: self.blankable(value, 0.02)
                for column, value in zip(ADDRESS, address)
            },
        }

    def trainer(self) -> dict:
        person = self.random.randrange(70)
        identity_index = person + self.pick([0] * 9 + [1])
        id_prefix = [
            "S67",
            "S68",
            "s80",
            "s50",
            "T01",
            "t30",
            "F80",
            "S95",
            "TXX",
            "S75",
            "S86",
        ][identity_index % 11]
        return {
            REF: self.blankable(
                f"CRS-202{person - self.pick([0, 0, 0, 0, 0, 0, 0, 1])}"
            ),
            RUN: self.numbered("", 160),
            "trainer_id": self.numbered("", 3),
            "trainer_id_number": self.blankable(
                f"{id_prefix}XXX{identity_index:03d}" if self.chance(0.9) else id_prefix
            ),
            "trainer_id_type_code": self.one_of("RES", "PASS"),
            "trainer_uuid": self.blankable(f"t-{person}"),
            "trainer_name": self.one_of(
                *[f"Person {person // 2}"] * 4,
                f" PERSON {person // 2}",
                "To Be Advised",
            ),
            "trainer_email": self.one_of(
                *[f"p{person}@example.test"] * 5, "Desk@example.test ", " "
            ),
            "trainer_practice_area": self.one_of("Data", "Care"),
            "trainer_qualification_level": self.one_of("Degree"),
            "trainer_experience": self.one_of("1 year", "5 years"),
        }

    def area(self) -> dict:
        return {
            REF: self.reference(),
            AREA: self.one_of("10", "10", "9", "2"),
            AREA_TEXT: self.one_of("Data", "Care"),
        }

    def language(self) -> dict:
        return {
            REF: self.reference(),
            LANGUAGE: self.one_of("English", "\tEnglish\u00a0", "Malay", " "),
        }

    def tag(self) -> dict:
        return {
            REF: self.reference(),
            "tag_source": self.pick(["featured", "programme"]),
            TAG: self.one_of("A", "B "),
        }

    def role(self) -> dict:
        return {REF: self.reference(), ROLE: self.pick([*ROLES, ""])}

    def mode(self) -> dict:
        return {REF: self.reference(), MODE: self.one_of("Full Time", "Part Time")}

    def address(self) -> dict:
        latitude, longitude = self.pick(
            [(1.3, 103.8)] * 4 + [(-0.005, 179.985), (-0.005, -180.0), (89.985, 10.0)]
        )
        invalid_coords = [None, float("nan"), 200.0]
        return {
            "postal_code": self.blankable(self.pick(POSTAL_CODES)),
            "block_number": self.one_of("7"),
            "road_name": self.one_of("EXAMPLE ROAD"),
            "latitutde": (
                self.pick(invalid_coords)
                if self.chance(0.15)
                else latitude + self.random.randrange(5) * 0.003
            ),
            "longitude": (
                self.pick(invalid_coords)
                if self.chance(0.05)
                else longitude + self.random.randrange(6) * 0.003
            ),
        }

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.sample(rows, len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def log(self, row_factory, count: int) -> list[dict]:
        rows = [{**row_factory(), ACCESSED_AT: self.stamp()} for _ in range(count)]
        return self.repeated(
            rows
            + [
                {**row, ACCESSED_AT: self.stamp()}
                for row in self.random.sample(rows, count // 3)
            ]
        )

    def mistyped(self, value: object, probability: float = 0.06) -> object:
        return (
            self.pick([None, 7, 2.50, True, "text", [], {}, [1, "a"]])
            if self.chance(probability)
            else value
        )

    def json_object(self, members: dict) -> object:
        return self.mistyped(
            {
                name: self.mistyped(value)
                for name, value in members.items()
                if self.chance(0.95)
            }
        )

    def json_array(self, item_factory, max_length: int) -> list:
        return [item_factory() for _ in range(self.random.randint(0, max_length))]

    def json_record(
        self, row: dict, members: dict[str, str], **extra_members: object
    ) -> object:
        return self.json_object(
            {
                **{member: row[column] for column, member in members.items()},
                **extra_members,
            }
        )

    def listed_course(self) -> object:
        item_factories = {
            listings.AREA_MEMBERS[AREA]: lambda: self.pick(["10", 9, None]),
            listings.AREA_MEMBERS[AREA_TEXT]: lambda: self.area()[AREA_TEXT],
            listings.LANGUAGES_MEMBER: lambda: self.language()[LANGUAGE],
            **dict.fromkeys(listings.TAG_MEMBERS.values(), lambda: self.tag()[TAG]),
        }
        row = {**self.course(), REF: self.reference(70)}
        arrays = {
            member: self.json_array(factory, 3)
            for member, factory in item_factories.items()
        }
        return self.json_record(
            row,
            {REF: listings.REF_MEMBER, **listings.COURSE_MEMBERS},
            uen="other case",
            **arrays,
        )

    def page(self) -> dict:
        def make_group() -> object:
            documents = [
                self.listed_course() for _ in range(self.pick([0, 1, 1, 1, 1, 2]))
            ]
            return self.json_object(
                {"groupValue": "g-1", "doclist": {"docs": documents}}
            )

        return {"grouped": {"GroupID": {"groups": self.json_array(make_group, 9)}}}

    def document(self) -> dict:
        def make_trainer_link() -> object:
            return self.json_object(
                {"trainer": self.json_record(self.trainer(), details.TRAINER_MEMBERS)}
            )

        def make_run() -> object:
            row = {**self.run(), RUN: self.blankable(self.random.randrange(120, 190))}
            return self.json_record(
                row,
                details.RUN_MEMBERS,
                linkCourseRunTrainer=self.json_array(make_trainer_link, 3),
            )

        row = self.detail()
        data = self.json_record(
            row,
            {REF: details.REF_MEMBER, **details.COURSE_MEMBERS},
            qualificationAttained=self.json_record(row, details.QUALIFICATION_MEMBERS),
            relevantJobRoles=",".join(
                self.json_array(lambda: self.pick([*ROLES, " Clerk\u3000", "", " "]), 4)
            ),
            modeOfTrainings=self.json_array(
                lambda: self.json_record(self.mode(), details.MODE_MEMBERS), 2
            ),
            courseRuns=self.json_array(make_run, 3),
        )
        return {"data": data}

    def response(self, response_id: int, payload: dict, **request: object) -> dict:
        return {
            "response_id": response_id,
            **request,
            "status": self.pick([None, 404, 429, 503]) if self.chance(0.08) else 200,
            "body": self.pick(BAD_BODIES) if self.chance(0.08) else json.dumps(payload),
            "error_message": self.one_of("timed out"),
            ACCESSED_AT: at(
                self.pick([31, 151, 151, 151, 154]),
                self.pick([0, 0, 0.5, 600, 601, 1200, 1801, 3600]),
            ),
        }


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _Generator(seed)
    offsets = [
        (crawl_id, 24 * (crawl_id + page)) for crawl_id in range(8) for page in range(4)
    ]
    offsets += [(0, 24), (1, 48), (2, 240), (8, 50), (8, 72)]
    pages = [
        generator.response(
            index, generator.page(), crawl_id=crawl_id, page_offset=offset
        )
        for index, (crawl_id, offset) in enumerate(offsets)
    ]
    documents = [
        generator.response(
            index, generator.document(), request_key=generator.reference(70)
        )
        for index in range(160)
    ]
    return {
        "listing_pages": generator.repeated(pages),
        "detail_responses": generator.repeated(documents),
        "courses": generator.log(generator.course, 220),
        "training_areas": generator.log(generator.area, 150),
        "course_languages": generator.log(generator.language, 90),
        "initiative_tags": generator.log(generator.tag, 90),
        "course_details": generator.log(generator.detail, 200),
        "job_roles": generator.log(generator.role, 240),
        "mode_of_trainings": generator.log(generator.mode, 90),
        "course_runs": generator.log(generator.run, 330),
        "trainers": generator.log(generator.trainer, 450),
        "addresses": generator.repeated([generator.address() for _ in range(45)]),
    }
