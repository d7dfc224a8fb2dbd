"""Accounts that belong together and sessions without personal data, against plain versions."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from viewscope.operators import people
from viewscope.operators.master import viewing_master
from viewscope.plans.extract import publish_extract
from viewscope.sources import readers as rd

PROFILES = "user_id long, email string, social_media_handle string"


def _persons(rows) -> set[tuple]:
    """Merges groups of accounts, contact by contact."""
    group = {r.user_id: {r.user_id} for r in rows}
    owner = {}
    for r in rows:
        for kind in ("email", "social_media_handle"):
            text = " ".join((r[kind] or "").split()).lower()
            if text in ("", "none"):
                continue
            other = group[owner.setdefault((kind, text), r.user_id)]
            if other is not group[r.user_id]:
                other |= group[r.user_id]
                for user in other:
                    group[user] = other
    return {(user, min(members), len(members)) for user, members in group.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_linked_accounts_match_plain_merging(spark, data_root, folder):
    profiles = rd.load_profiles(spark, os.path.join(data_root, folder))
    got = [tuple(r) for r in people.linked_subscribers(profiles).collect()]
    assert len(got) == len(set(got)) and set(got) == _persons(profiles.collect())


def test_accounts_are_linked_through_others(spark):
    # Made-up contacts: 5 and 3 share an address, 3 and 9 a handle; 7 uses that handle as its address.
    rows = [(5, " A@x  y", None), (3, "a@X y", "None"), (3, "", "@h"), (9, "none", "@H "), (7, "@h", " \t"), (8, None, "NONE"), (8, None, "NONE")]
    got = people.linked_subscribers(spark.createDataFrame(rows, PROFILES)).collect()
    assert sorted(map(tuple, got)) == [(3, 3, 3), (5, 3, 3), (7, 7, 1), (8, 8, 1), (9, 3, 3)]
    assert people.linked_subscribers(spark.createDataFrame([], PROFILES)).count() == 0


def _plainly_coarsened(rows, least):
    labels = list(people.COARSENED)
    now = [[r.user_id, *(r[c] for c in labels)] for r in rows]
    for i, unknown in enumerate(people.COARSENED.values(), start=1):
        users = defaultdict(set)
        for r in now:
            users[tuple(r[1:])].add(r[0])
        rare = [len(users[tuple(r[1:])] - {None}) < least for r in now]
        for r, few in zip(now, rare):
            r[i] = unknown if few else r[i]
    return now


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_extract_names_nobody(spark, data_root, scratch_dir, folder):
    d = os.path.join(data_root, folder)
    sessions, profiles = rd.load_sessions(spark, d), rd.load_profiles(spark, d)
    secret = b"made up for this test"
    extract = publish_extract(sessions, profiles, secret, f"{scratch_dir}/extract")
    assert extract.columns == list(people.EXTRACT_COLUMNS)
    got = extract.collect()

    master = viewing_master(sessions, profiles).collect()
    names = {r.user_id: r.viewer for r in sessions.select("user_id", people.pseudonym("user_id", secret).alias("viewer")).collect()}
    assert names.pop(None, None) is None and len(set(names.values())) == len(names) and all(len(n) == 32 for n in names.values())
    want = Counter()
    for r, (user, *labels) in zip(master, _plainly_coarsened(master, 10)):
        label = dict(zip(people.COARSENED, labels))
        want[(names.get(user), r.channel, r.local_date, r.hour_of_day, r.duration_minutes, *(label[c] for c in extract.columns[5:]))] += 1
    assert Counter(map(tuple, got)) == want

    dictionary = spark.read.csv(f"{scratch_dir}/extract/data_dictionary", header=True).collect()
    assert [(r.name, r.type) for r in dictionary] == extract.dtypes and all(r.meaning for r in dictionary)


def test_pseudonyms_depend_on_the_secret_alone(spark):
    ids = spark.createDataFrame([(2**53 + 1,), (2**53,), (None,), (7,)], "user_id long")
    one, again, other = ([r[0] for r in ids.select(people.pseudonym("user_id", s)).collect()] for s in (b"made up", b"made up", b"another"))
    assert one == again and one[2] is None and len(set(one)) == 4
    assert set(one) & set(other) == {None}
