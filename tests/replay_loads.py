"""Plain-Python replays of the silver loads, row by row: brute-force versions
of the Spark jobs for small inputs."""

from __future__ import annotations

import datetime as dt
import re

import pyarrow.parquet as pq

INT_TEXT = re.compile(r"([+-]?[0-9]+)([.][0-9]+)?")
MDY = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})")
OPEN = dt.date(9999, 12, 31)
INT32 = (-(2 ** 31), 2 ** 31 - 1)
INT64 = (-(2 ** 63), 2 ** 63 - 1)


def read(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def slices(rows):
    names = {r["load_slice"] for r in rows}
    return (["all"] if "all" in names else []) + sorted(n for n in names if n != "all")


def lenient(v, bounds=INT32):
    if v is None:
        return None
    m = INT_TEXT.fullmatch(str(v).strip(" "))
    if not m:
        return None
    n = int(m.group(1))
    return n if bounds[0] <= n <= bounds[1] else None


def mdy(v):
    if v is None:
        return None
    m = MDY.fullmatch(v)
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None


def _last_day(d):
    return (d + dt.timedelta(days=1)).month != d.month


def age(dob, on):
    if dob is None or on is None:
        return None
    months = (on.year - dob.year) * 12 + (on.month - dob.month)
    if not (on.day == dob.day or (_last_day(on) and _last_day(dob))):
        months += (on.day - dob.day) / 31
    return int(months / 12)


def initials(name):
    if name is None:
        return None
    return "".join(w[0] for w in name.split(" ") if w).upper()


def propercase(name):
    if name is None:
        return None
    return " ".join(w[:1].upper() + w[1:].lower() for w in name.lower().split(" "))


class Rejected(Exception):
    pass


def upsert_chain(rows, clean, gate, key, history_gate=None, order=None):
    """History rows (repeats kept) then increments merged by key.

    Returns (history rows, final rows without keys, rejected slices)."""
    by_slice = {s: [r for r in rows if r["load_slice"] == s] for s in slices(rows)}
    history = []
    rejected = []
    raw = by_slice.get("all", [])
    try:
        cleaned = clean(raw)
        (history_gate or gate)(cleaned, raw)
        history = cleaned
    except Rejected:
        history = []
        rejected.append("all")
    # Merge semantics: a source row replaces every table row with its key.
    table = list({tuple(sorted(x.items())): x for x in history}.values())
    if order:  # of different history rows for one key, the greatest enters; NULL is lowest
        table.sort(key=lambda r: [(r[c] is not None, r[c] if r[c] is not None else "") for c in order])
        table = [r for r in table if key(r) is None] + list({key(r): r for r in table if key(r) is not None}.values())
    for name, raw in by_slice.items():
        if name == "all":
            continue
        try:
            cleaned = list({tuple(sorted(x.items())): x for x in clean(raw)}.values())
            gate(cleaned, raw)
            keys = [key(r) for r in cleaned]
            if len(keys) != len(set(keys)):
                raise Rejected("duplicate key")
        except Rejected:
            rejected.append(name)
            continue
        for r in cleaned:
            hits = [i for i, t in enumerate(table) if key(t) == key(r)]
            for i in hits:
                table[i] = r
            if not hits:
                table.append(r)
    return history, table, rejected


def team(folder):
    def clean(raw):
        out = []
        for r in raw:
            name = r["Team_Name"].lower() if r["Team_Name"] is not None else None
            out.append({"Team_Id": lenient(r["Team_Id"]), "Team_Name": name, "Team_Name_Short": initials(name)})
        return out

    def gate(cleaned, raw):
        if any(r["Team_Id"] is None for r in cleaned):
            raise Rejected("null id")
    return upsert_chain(read(folder, "team_feed"), clean, gate, lambda r: r["Team_Id"])


def schedule(folder):
    cols = ["Team1", "Team2", "Season_Year", "Venue_Name", "City_Name", "Country_Name"]

    def clean(raw):
        return [{"match_id": r["match_id"], "match_date": mdy(r["match_date"]), **{c: r[c] for c in cols}}
                for r in raw]

    def history_gate(cleaned, raw):
        if any(r["match_date"] is not None and mdy(r["match_date"]) is None for r in raw):
            raise Rejected("date")

    def gate(cleaned, raw):
        history_gate(cleaned, raw)
        if any(r["match_id"] is None for r in cleaned):
            raise Rejected("null id")
    return upsert_chain(read(folder, "schedule_feed"), clean, gate, lambda r: r["match_id"], history_gate,
                        ["match_date", *cols])


def status(folder):
    def clean(raw):
        out = []
        for r in raw:
            toss = r["Toss_Name"].lower() if r["Toss_Name"] is not None else None
            outcome = r["Outcome_Type"].lower() if r["Outcome_Type"] is not None else None
            win = r["Win_Type"].lower() if r["Win_Type"] is not None else None
            if outcome == "tied":
                win = "tie"
            if outcome is None or outcome == "abandoned":
                continue
            if win == "run":
                win = "runs"
            out.append({"match_id": lenient(r["match_id"], INT64), "Toss_winner": r["Toss_winner"],
                        "match_winner": r["match_winner"], "Toss_Name": toss, "Win_Type": win,
                        "Outcome_Type": outcome, "ManOfMach": lenient(r["ManOfMach"], INT64),
                        "Win_Margin": lenient(r["Win_Margin"])})
        return out

    def gate(cleaned, raw):
        for r in cleaned:
            if r["Toss_Name"] not in ("bat", "field") or r["match_id"] is None:
                raise Rejected("toss or id")
            if r["Win_Type"] not in ("runs", "wickets", "tie", "no result"):
                raise Rejected("win type")
    return upsert_chain(read(folder, "status_feed"), clean, gate, lambda r: r["match_id"])


def appearance(folder):
    text = ["Role_Desc", "Opposit_Team", "Season_year", "Batting_Status", "Bowling_Status", "Player_Captain",
            "Opposit_captain", "Player_keeper", "Opposit_keeper"]

    def clean(raw):
        return [{"Match_Id": lenient(r["Match_Id"], INT64), "Player_Id": lenient(r["Player_Id"], INT64),
                 "is_manofThematch": lenient(r["is_manofThematch"], INT64) == 1,
                 "IsPlayers_Team_won": lenient(r["IsPlayers_Team_won"], INT64) == 1,
                 **{c: r[c] for c in text}} for r in raw]

    def gate(cleaned, raw):
        if any(r["Match_Id"] is None or r["Player_Id"] is None for r in cleaned):
            raise Rejected("ids")
    return upsert_chain(read(folder, "appearance_feed"), clean, gate, lambda r: (r["Match_Id"], r["Player_Id"]))


PLAYER_ATTRS = ["Player_Id", "Player_Name", "DOB", "Batting_hand", "Bowling_skill", "Country_Name", "Player_team"]


def players(folder):
    """Final type-2 dimension rows (without surrogate keys) after all slices."""
    return players_with_rejections(folder)[0]


def players_with_rejections(folder):
    """Final dimension rows and the slices the loads reject."""
    rows = read(folder, "player_feed")
    by_slice = {s: [r for r in rows if r["load_slice"] == s] for s in slices(rows)}

    def clean(raw):
        if any(r["DOB"] is not None and mdy(r["DOB"]) is None for r in raw):
            raise Rejected("date")
        out = []
        for r in raw:
            season = lenient(r["Season_year"])
            dob = mdy(r["DOB"])
            if season is None:
                raise Rejected("season")
            a = age(dob, dt.date(2020, 1, 1))
            if a is None or a < 16:
                raise Rejected("age")
            out.append({"Player_Id": r["Player_Id"], "Player_Name": propercase(r["Player_Name"]), "DOB": dob,
                        "Batting_hand": r["Batting_hand"], "Bowling_skill": r["Bowling_skill"],
                        "Country_Name": r["Country_Name"], "Player_team": r["Player_team"],
                        "start": dt.date(season, 1, 1)})
        return list({tuple(sorted(x.items(), key=lambda kv: kv[0])): x for x in out}.values())

    dim = []
    rejected = []
    try:
        hist = clean(by_slice.get("all", []))
        if len({(r["Player_Id"], r["start"]) for r in hist}) != len(hist):
            raise Rejected("dup")
        per = {}
        for r in sorted(hist, key=lambda r: r["start"]):
            per.setdefault(r["Player_Id"], []).append(r)
        for pid, seq in per.items():
            runs = [r for i, r in enumerate(seq) if i == 0 or seq[i - 1]["Player_team"] != r["Player_team"]]
            for i, r in enumerate(runs):
                end = runs[i + 1]["start"] - dt.timedelta(days=1) if i + 1 < len(runs) else OPEN
                dim.append({**{c: r[c] for c in PLAYER_ATTRS}, "start": r["start"], "end": end})
    except Rejected:
        dim = []
        rejected.append("all")
    for name, raw in by_slice.items():
        if name == "all":
            continue
        try:
            batch = clean(raw)
            if len({r["Player_Id"] for r in batch}) != len(batch):
                raise Rejected("dup")
            new = [dict(r) for r in dim]
            for b in batch:
                mine = [r for r in new if r["Player_Id"] == b["Player_Id"]]
                opened = [r for r in mine if r["end"] == OPEN]
                if not opened:
                    new.append({**{c: b[c] for c in PLAYER_ATTRS}, "start": b["start"], "end": OPEN})
                    continue
                o = opened[0]
                if o["Player_team"] == b["Player_team"]:
                    continue
                if b["start"] > o["start"]:
                    o["end"] = b["start"] - dt.timedelta(days=1)
                    new.append({**{c: b[c] for c in PLAYER_ATTRS}, "start": b["start"], "end": OPEN})
                elif b["start"] == o["start"]:
                    o.update({c: b[c] for c in PLAYER_ATTRS})
                else:
                    valid = [r for r in mine if r["start"] <= b["start"] <= r["end"]]
                    if not valid or valid[0]["Player_team"] != b["Player_team"]:
                        raise Rejected("history")
            dim = new
        except Rejected:
            rejected.append(name)
            continue
    return dim, rejected
