"""Generate a small catalogue in which nearly every row covers an edge case.

All data is synthetic, including the corrupted text and the account names.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta, timezone

from fondsmith.template import NOTE_TYPES, TEMPLATE_COLUMNS

START = datetime(2024, 2, 28, 22, tzinfo=timezone.utc)

TERMS = {
    "level": ["series", "subseries", "file", "subfile", "File", "item"],
    "extent_type": ["megabytes", "terabytes", "bytes", "files", "item", "a; b"],
    "extent_portion": ["whole", "part"],
    "date_type": ["single", "inclusive"],
    "date_label": ["creation", "création"],
    "restriction_type": ["ClosedByDonor", "OnSiteOnly", "RestrictedFragileSpecColl"],
}
IDENTIFIERS = [
    '["MS 343",null]',
    "HMS 343.8",
    "ms 343",
    "MS343",
    None,
    "MS 343",
    "Mſ 343",
]
TEXTS = [
    *("", " ", "Letters", "letters ", " LETTERS\t", 'the "blue" box', "the 'blue' box"),
    *(
        "a; b",
        "a;b",
        "; ",
        "x, y",
        "two\nlines",
        "old\r\nmac\rends",
        "back\\slash\\",
        '"',
        "?",
    ),
    *(
        "Zoë",
        "ZoÃ«",
        "Ã« and ë",
        "Ã",
        "￮",
        "📼 tape",
        "É",
        "é",
        '}{ "]',
        "$1 {subject}",
    ),
    *(
        "see the processinfo",
        'an "type":"arrangement" accessrestrict',
        "null",
        "#1",
        "\xa0\x85",
    ),
]
PERIODS = [
    *(
        "2001",
        "2001-05",
        "2024-03",
        "2024-03-11",
        "2024-03-10",
        "2024-03-12",
        "2024-02-29",
    ),
    *(
        "2023-02-29",
        "2001-13",
        "0000",
        "0001",
        "9999",
        "1582-10-10",
        "2001-5",
        " 2001",
        "2001\n",
    ),
    *("１９９０", "1990s", "", "2001,2002"),
]
NUMBERS = [
    "1",
    "2.50",
    "007",
    ".5",
    "3.",
    "1e3",
    "1,204",
    "ca. 4",
    " 4",
    "4\n",
    "1; 2",
    "",
]
UNKNOWN_MEMBER_VALUES = [
    None,
    {},
    [],
    2**63 + 1,
    -0.25,
    [[1, {"a": None}], "x"],
    {"a/b": 1, "a": {"b": True}},
]
BOILERPLATE = "Closed to all readers under the deed of gift until further notice"
EMPTY_SHEET_CONTENTS = [b"", b"", b"\r\n\n"]
SHEET_NAMES = [
    "update",
    "update",
    "update",
    "create",
    "create",
    "re-created update",
    "UPDATE",
]


class _DataGenerator(random.Random):
    def maybe(self, values, probability=0.75):
        return self.choice(values) if self.random() < probability else None

    def sparse(self, missing_rate=0.1, **fields) -> dict:
        """Shuffle the fields, randomly drop or null some, and sometimes add an unknown field."""
        if self.random() < 0.2:
            fields[self.choice(["local", "Title", "", "é.x"])] = self.choice(
                UNKNOWN_MEMBER_VALUES
            )
        sampled = [
            (name, value)
            for name, value in fields.items()
            if self.random() > missing_rate / 2
        ]
        self.shuffle(sampled)
        return {
            name: value if self.random() > missing_rate / 2 else None
            for name, value in sampled
        }

    def several(self, factory, counts=(0, 0, 1, 1, 1, 2, 3)) -> list:
        return [factory() for _ in range(self.choice(counts))]

    def json_text(self, value, corruption_rate=0.08) -> str:
        format_options = self.choice(
            [{"separators": (",", ":")}] * 3 + [{}, {"indent": 1}]
        )
        text = json.dumps(value, ensure_ascii=self.random() < 0.3, **format_options)
        if self.random() < 0.1:
            text = text.replace('"access', '"\\u0061ccess').replace(
                '"scope', '"\\u0073cope'
            )
        if self.random() < corruption_rate:
            truncated = text[: self.randrange(len(text))]
            return self.choice(
                [
                    truncated,
                    truncated,
                    text + "}",
                    text + text,
                    f"{text},{text}",
                    f"[{text}]",
                    "",
                ]
            )
        return self.choice([text, text, f" {text}\n"])

    def wording(self) -> str:
        variant = f"{BOILERPLATE.upper()} {self.randrange(99)}"
        variant += self.choice(["", " a b c", " a b c d"])
        return self.choice(
            [self.choice(TEXTS), self.choice(TEXTS), BOILERPLATE, variant]
        )

    def note(self) -> dict:
        def generate_subnote():
            return self.sparse(
                jsonmodel_type="note_text", content=self.wording(), publish=False
            )

        def generate_restriction_type():
            return self.choice([*TERMS["restriction_type"], "", '[x"]'])

        note = self.sparse(
            0.15,
            jsonmodel_type="note_multipart",
            type=self.choice(
                [*NOTE_TYPES, *["accessrestrict"] * 4, "odd", "Arrangement", ""]
            ),
            subnotes=self.several(generate_subnote, (0, 1, 1, 1, 1, 1, 2)),
        )
        if self.random() < 0.6:
            restriction = self.sparse(
                0.4,
                begin=self.choice(PERIODS),
                end=self.choice(PERIODS),
                local_access_restriction_type=self.several(generate_restriction_type),
            )
            note["rights_restriction"] = self.maybe([restriction], 0.9)
        return note

    def document(self, uri: str) -> dict:
        def generate_extent():
            return self.sparse(
                number=self.choice(NUMBERS), portion="part", extent_type="files"
            )

        def generate_date():
            return self.sparse(
                begin=self.choice(PERIODS), date_type="single", label="creation"
            )

        def generate_instance():
            link = self.sparse(
                ref=_object_uri(self.choice([1, *[self.randrange(170)] * 9]))
            )
            return self.sparse(instance_type="digital_object", digital_object=link)

        return self.sparse(
            uri=uri,
            jsonmodel_type="archival_object",
            title=self.choice(TEXTS),
            level=self.choice(TERMS["level"]),
            component_id=self.choice(TEXTS[:8]),
            resource=self.sparse(ref=f"/repositories/12/resources/{self.randrange(4)}"),
            extents=self.several(generate_extent),
            dates=self.several(generate_date),
            notes=self.several(self.note, (0, 1, 2, 3, 5)),
            instances=self.several(generate_instance),
        )

    def cells(self, target_uri: str | None) -> dict:
        def get_candidates(name: str) -> list[str]:
            if name.endswith(("_begin", "_end", "_date")):
                return PERIODS
            for list_name, terms in TERMS.items():
                if list_name in name:
                    return [
                        *terms,
                        *terms,
                        "",
                        terms[0].upper(),
                        terms[1][1:] + "é",
                        "📼" + terms[1],
                    ]
            overrides = {
                "extent_number": NUMBERS,
                "use_standard": ["Y", "Y", "y", "Y ", ""],
            }
            return next(
                (values for key, values in overrides.items() if key in name), TEXTS
            )

        groups = ("_1", "_2", "date_", "")
        fill_rates = {
            group: self.choice([0.0, 0.9]) if group else 0.3 for group in groups
        }
        row = {
            name: self.maybe(
                get_candidates(name), next(fill_rates[g] for g in groups if g in name)
            )
            for name in TEMPLATE_COLUMNS
        }
        return row | {
            "repository": self.maybe(["/repositories/12", "/repositories/5", ""]),
            "resource": self.maybe(["/repositories/12/resources/1", ""]),
            "archival_object_uri": target_uri,
        }

    def moment(self) -> datetime:
        """Return a timestamp on a half hour or one microsecond later, to test exact boundaries."""
        return START + timedelta(
            minutes=30 * self.randrange(60), microseconds=self.choice([0, 0, 1])
        )


def _object_uri(object_id: int) -> str:
    return f"/repositories/12/digital_objects/{object_id}"


def _generate_parents(rng: _DataGenerator) -> dict[int, int | None]:
    """Generate parent IDs for wide trees, a deep chain, orphans and cycles with descendants."""
    parents = {-3: None, 1: None, 2: None, 3: None, 2**40: -3}
    for record_id in range(4, 160):
        parents[record_id] = rng.choice([1, None, *[rng.randrange(1, record_id)] * 5])
    parents |= {record_id: record_id - 1 for record_id in range(160, 230)}
    parents |= {record_id: record_id - 1 for record_id in range(300, 318)}
    return parents | {
        400: 400,
        401: 400,
        410: 412,
        411: 410,
        412: 411,
        413: 412,
        414: 413,
    }


def _generate_sheet_bytes(rng: _DataGenerator, target_uris: list) -> bytes:
    header = list(TEMPLATE_COLUMNS)
    rng.shuffle(header)
    header = rng.choice(
        [*[header] * 4, [*header, "title", 'an "extra"'], header[1:], ["title"]]
    )
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n", "\r"])
    lines = [header]
    for _ in range(rng.choice([0, 3, 8, 12])):
        row = rng.cells(rng.choice(target_uris))
        cells = [row.get(name) or "" for name in header[:26]] + rng.sample(
            TEXTS, len(header[26:])
        )
        lines.append(
            rng.choice([*[cells] * 9, cells[:-1], [*cells, ""], [], [""] * len(header)])
        )
    for cells in lines:
        line_buffer = io.StringIO()
        csv.writer(line_buffer, lineterminator="\r\n").writerow(cells)
        buffer.write(
            line_buffer.getvalue()[:-2].replace("Letters", '3.5" disks') + line_ending
        )
    content = buffer.getvalue().removesuffix(rng.choice(["", line_ending]))
    return content.encode(
        rng.choice([*["latin-1"] * 6, "utf-8", "utf-8-sig"]), "replace"
    )


def _generate_backup_text(rng: _DataGenerator, documents: list[dict]) -> str:
    def generate_copy() -> str:
        stored_row = rng.choice(documents[:25])
        value = rng.choice(
            [
                rng.document(stored_row["uri"]),
                rng.document("/gone"),
                {"error": None},
                {},
            ]
        )
        text = rng.choice([rng.json_text(value), stored_row["record_json"]])
        return text + rng.choice([*[""] * 8, "\n ", ",", "]", "x", '"', "7"])

    return rng.choice(["", "", " \n"]) + "".join(
        rng.several(generate_copy, (0, 1, 1, 2, 3, 4))
    )


def generate_edge_case_catalogue(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all twelve tables, keyed by table name."""
    rng = _DataGenerator(seed)
    term_pairs = [(name, term) for name, terms in TERMS.items() for term in terms]
    terms = [
        {"id": i, "list_name": name, "term": term}
        for i, (name, term) in enumerate(term_pairs)
    ]

    def sample_term_id(list_name: str) -> int | None:
        return rng.maybe(
            [term["id"] for term in terms if term["list_name"] == list_name] * 3 + [99],
            0.9,
        )

    records = [
        {
            "id": record_id,
            "repo_id": rng.choice([12, 12, 12, 5]),
            "root_record_id": rng.maybe([1, 1, 1, *range(9)], 0.9),
            "level_id": sample_term_id("level") if not 165 < record_id < 225 else 2,
            "parent_id": parent_id,
            "sibling_position": rng.maybe([-1, 0, 0, 1, 2, 10]),
            "title": rng.maybe(TEXTS, 0.9),
            "component_id": rng.maybe(TEXTS),
        }
        for record_id, parent_id in _generate_parents(rng).items()
    ]
    owner_ids = [record["id"] for record in records if not 165 < record["id"] < 225]
    owner_ids += [None, 999, 7, 8] * 12
    uris = [
        f"/repositories/{row['repo_id']}/archival_objects/{row['id']}"
        for row in records
    ]
    documents = [
        {
            "uri": uri,
            "resource_uri": rng.maybe(
                [f"/repositories/12/resources/{n}" for n in (1, 1, 2, 3)]
            ),
            "lock_version": rng.randrange(4),
            "record_json": rng.json_text(rng.document(uri)),
        }
        for uri in [*uris[:-6], "/repositories/12/archival_objects/500", "odd uri"]
    ]
    target_uris = [*uris, *uris[:30] * 14, *[None, "", f" {uris[0]}", "/nowhere"] * 3]

    def generate_child_rows(count: int, factory) -> list[dict]:
        ids = rng.sample(range(-5, 3 * count), count)
        return [
            {"id": row_id, "archival_object_id": rng.choice(owner_ids), **factory()}
            for row_id in ids
        ]

    changes = []
    for change_id in rng.sample(range(1000), 260):
        uri = rng.choice(
            [*uris, *uris[:4] * 20, "/repositories/7x", "/repositories/", "new"]
        )
        kind = rng.choice([*["save"] * 5, "delete", "merge"])
        changed_at = rng.moment()
        delay = timedelta(
            hours=rng.choice([0, 0, 1, 1, 40]), microseconds=rng.choice([0, 1])
        )
        changes.append(
            {
                "change_id": change_id,
                "uri": uri,
                "lock_version": rng.choice(
                    [*range(6)] * 4 + [-1, 65535, 65536, 200000]
                ),
                "change_kind": kind,
                "editor": rng.maybe(["ash", "ash", "Ash", "", "night loader"], 0.9),
                "changed_at": changed_at,
                "received_at": changed_at + delay,
                "record_json": rng.maybe([rng.json_text(rng.document(uri))], 0.9),
            }
        )

    folders = [
        "in",
        "in/a b",
        "_late",
        ".dot",
        "x=1",
        "100%25 +",
        "é[1]{*}?",
        "a:b#",
        "長" * 80,
    ]
    return {
        "enumeration_value": terms,
        "collection_resource": [
            {"id": i + 1, "repo_id": 5 if i == 5 else 12, "identifier": identifier}
            for i, identifier in enumerate(IDENTIFIERS)
        ],
        "archival_object": records,
        "record_date": generate_child_rows(
            300,
            lambda: {
                "date_expression": rng.maybe(TEXTS, 0.5),
                "date_begin": rng.maybe(PERIODS),
                "date_end": rng.maybe(PERIODS),
                "date_type_id": sample_term_id("date_type"),
                "label_id": sample_term_id("date_label"),
            },
        ),
        "record_extent": generate_child_rows(
            350,
            lambda: {
                "extent_number": rng.maybe(NUMBERS),
                "container_summary": rng.maybe(TEXTS, 0.4),
                "extent_type_id": sample_term_id("extent_type"),
                "portion_id": sample_term_id("extent_portion"),
            },
        ),
        "record_note": generate_child_rows(
            700, lambda: {"notes": rng.maybe([rng.json_text(rng.note())], 0.97)}
        ),
        "record_document": documents,
        "digital_object": [
            {
                "uri": _object_uri(n),
                "record_json": rng.json_text(rng.sparse(title=rng.choice(TEXTS))),
            }
            for n in range(160)
        ],
        "template_row": [
            {
                "row_id": row_id,
                "file_path": f"{rng.choice(SHEET_NAMES)}_{rng.randrange(3)}.csv",
                "submitted_at": rng.moment(),
                **rng.cells(rng.choice(target_uris)),
            }
            for row_id in rng.sample(range(-9, 2000), 900)
        ],
        "template_file": [
            {
                "file_path": f"{rng.choice(folders)}/{rng.choice(SHEET_NAMES)}_{n}.csv",
                "uploaded_at": rng.moment(),
                "file_bytes": (
                    EMPTY_SHEET_CONTENTS[n]
                    if n < 3
                    else _generate_sheet_bytes(rng, [*uris, ""])
                ),
            }
            for n in range(50)
        ],
        "record_change": changes + rng.sample(changes, 40),
        "backup_file": [
            {
                "file_path": f"run/{n}.json",
                "written_at": START - timedelta(days=rng.randrange(4)),
                "file_text": _generate_backup_text(rng, documents),
            }
            for n in range(90)
        ],
    }
