"""An eight-user fixture covering window edges, silent users and incomplete labels.

Activity is written ``day:type``; every value is 0. Types map onto the log's own:
``login`` is an app start, ``view`` a play and ``click`` a like.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TYPE = {"login": "launch", "view": "play", "click": "like"}

USERS = {1: 1, 2: 3, 3: 12, 4: 20, 5: 23, 6: 26, 7: 30, 8: 5}

ACTIVITY = {
    1: "1:login 1:view 9:view 10:view 22:click 23:view 23:view 24:view",
    2: "3:login",
    3: "12:login 12:click 13:view 14:view 17:click 30:view",
    4: "20:login 23:view",
    5: "23:login 23:view 25:click",
    6: "26:login 28:view",
    7: "30:login",
    8: "5:login 16:view",
}


def users(spark: SparkSession) -> DataFrame:
    rows = [(uid, reg, "s" + str(uid % 2), uid % 3) for uid, reg in USERS.items()]
    return spark.createDataFrame(rows, "user_id BIGINT, reg_day INT, segment STRING, nation INT")


def activity(spark: SparkSession) -> DataFrame:
    rows = []
    for uid, text in ACTIVITY.items():
        for item in text.split():
            day, kind = item.split(":")
            rows.append((uid, int(day), TYPE[kind], 0))
    return spark.createDataFrame(rows, "user_id BIGINT, day INT, event_type STRING, value INT").selectExpr(
        "user_id", "day", "event_type", "CAST(value AS DECIMAL(18,2)) AS value")


# cutoff, user_id -> tenure, all_events, all_active_days, reg_events, post_events,
# post_active_days, all_recency, label (before NULLs are filled)
EXPECTED = {
    (16, 1): (16, 2, 2, 2, 2, 2, 6, 1),
    (16, 2): (14, 1, 1, 1, 0, 0, 13, 0),
    (16, 3): (5, 4, 3, 2, 2, 2, 2, 1),
    (16, 8): (12, 2, 2, 1, 1, 1, 0, 0),
    (23, 1): (23, 4, 3, 2, 4, 3, 0, 1),
    (23, 2): (21, 0, 0, 1, 0, 0, None, 0),
    (23, 3): (12, 5, 4, 2, 3, 3, 6, 1),
    (23, 4): (4, 2, 2, 1, 1, 1, 0, 0),
    (23, 5): (1, 2, 1, 2, 0, 0, 0, 1),
    (23, 8): (19, 1, 1, 1, 1, 1, 7, 0),
    (30, 1): (30, 4, 3, 2, 4, 3, 6, None),
    (30, 2): (28, 0, 0, 1, 0, 0, None, None),
    (30, 3): (19, 2, 2, 2, 2, 2, 0, None),
    (30, 4): (11, 2, 2, 1, 1, 1, 7, None),
    (30, 5): (8, 3, 2, 2, 1, 1, 5, None),
    (30, 6): (5, 2, 2, 1, 1, 1, 2, None),
    (30, 7): (1, 1, 1, 1, 0, 0, 0, None),
    (30, 8): (26, 0, 0, 1, 0, 0, None, None),
}

# Single-day labels per user in tenure order; users 6 and 7 have none.
SINGLE_DAY_LABELS = {1: [0, 1, 1, 1, 1], 2: [0, 0, 0, 0, 0], 3: [1, 1, 1, 1, 1], 4: [1, 1, 1, 0],
                     5: [1], 8: [0, 0, 0, 0, 1]}
