"""Small hand-built shop tables for fixture tests (all rows made up for the tests)."""

from __future__ import annotations

from clickflow.schema import RAW_ACTION_SCHEMA, USER_SCHEMA

# user_id, age, professional, city, sex
USERS = [
    (1, "user_1", "name_1", 20, "professional_1", "city_1", "male"),
    (2, "user_2", "name_2", 50, "professional_2", "city_2", "female"),
    (3, "user_3", "name_3", 19, "professional_1", "city_1", "female"),
]

# action_id is implied by position; columns follow the raw log.
_ACTIONS = [
    ("s1", 1, "2019-08-02 7:00:00", 1, "apple pie", -1, None, None),
    ("s1", 1, "2019-08-02 7:00:01", 2, "apple", -1, None, None),
    ("s1", 1, "2019-08-02 7:00:02", 3, None, 5, None, None),
    ("s1", 1, "2019-08-02 7:00:03", 1, None, 5, None, None),
    ("s2", 2, "2019-08-02 10:00:00", 1, None, 7, None, None),
    ("s2", 2, "2019-08-02 10:30:00", 2, None, -1, "7,8", None),
    ("s2", 2, "2019-08-02 10:30:00", 4, None, -1, None, "8"),
    ("s3", 2, "2019-08-03 23:00:00", 2, None, 7, None, None),
    ("s4", 3, "2019-08-03 12:00:00", 2, None, 5, None, None),
    ("s4", 3, "2019-08-03 12:00:31", 3, None, -1, None, "9"),
    ("s5", 9, "2019-08-03 12:00:00", 1, None, -1, "8", None),
    ("s6", 1, "2019-08-01 9:00:00", 1, None, 7, None, None),
]


def raw_row(session, user, time, page, keyword=None, click=-1, orders=None, pays=None, city=0, date=None):
    day = date or time.split(" ")[0]
    return (day, user, session, page, time, keyword, click, click, orders, orders, pays, pays, city)


def golden_actions(spark):
    rows = [raw_row(s, u, t, p, k, c, o, y) for s, u, t, p, k, c, o, y in _ACTIONS]
    return spark.createDataFrame(rows, RAW_ACTION_SCHEMA)


def golden_users(spark):
    return spark.createDataFrame(USERS, USER_SCHEMA)


def actions(spark, rows):
    return spark.createDataFrame([raw_row(*r) if not isinstance(r, dict) else raw_row(**r) for r in rows], RAW_ACTION_SCHEMA)
