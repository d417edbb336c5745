"""Random edit log generator and a reference implementation that applies the edits sequentially."""

import random

from tests.samples import NAN, make_applicant, make_edit

ROSTER_ROWS = [
    make_applicant(i, f"{i % 20}번", school=f"s{i}", points=i, blocks=NAN)
    for i in range(25)
]
ROSTER_ROWS.append(make_applicant(99, None))
COLUMNS = ("applicant_no", "school", "points", "blocks")


def generate_random_edits(seed: int) -> list[dict]:
    """Generate randomly ordered edits with tied timestamps, missing values, unknown edit kinds and duplicates."""
    rng = random.Random(seed)
    edits = [
        make_edit(
            edit_id,
            rng.randrange(12),
            rng.choice(["set", "set", "set", "put", "drop", "PUT", None]),
            rng.choice([None, "7번", *[f"{rng.randrange(5, 45)}번"] * 6]),
            school=rng.choice([None, "", f"e{edit_id}"]),
            points=rng.choice([None, edit_id]),
            blocks=rng.choice([None, NAN, edit_id / 2]),
        )
        for edit_id in range(-20, 160)
    ]
    edits += edits[::7]
    rng.shuffle(edits)
    return edits


def replay_edits(edits: list[dict]) -> list[tuple]:
    def get_populated_fields(row):
        return {
            name: row[name]
            for name in COLUMNS[1:]
            if row.get(name) is not None and row[name] == row[name]
        }

    roster = {}
    for row in ROSTER_ROWS:
        roster.setdefault(row["applicant_no"], get_populated_fields(row))
    for edit in sorted(edits, key=lambda edit: (edit["edited_at"], edit["edit_id"])):
        applicant_no = edit["applicant_no"]
        if edit["edit_kind"] in ("put", "drop"):
            roster.pop(applicant_no, None)
        if edit["edit_kind"] in ("put", "set"):
            roster.setdefault(applicant_no, {}).update(get_populated_fields(edit))
    return sorted(
        (applicant_no, *map(row.get, COLUMNS[1:]))
        for applicant_no, row in roster.items()
        if applicant_no is not None
    )


def find_invalid_edits(edits: list[dict]) -> list[tuple]:
    invalid_edits = [
        row
        for row in edits
        if row["applicant_no"] is None or row["edit_kind"] not in ("put", "set", "drop")
    ]
    return sorted({(row["edit_id"],) for row in invalid_edits})
