"""Schema of the speed dating export, with one row per participant per date."""

from tablewright.sources.tables import Table

# Interest columns from the questionnaire, and the ratings that each participant gives their partner.
INTERESTS = (
    "sports tvsports exercise dining museums art hiking gaming clubbing reading tv theater "
    "movies concerts music shopping yoga"
).split()
RATINGS = "attr sinc intel fun amb shar liking prob".split()
FOLLOW_UPS = ["expnum", "date_3", "attr3_s", "attr7_3"]
UNUSED = ["iid", "pid", "wave", "hometown", "income", *FOLLOW_UPS]

EXPORT_ENCODING = "ISO-8859-1"

SPEED_DATES = Table(
    "speed_dates",
    "iid bigint, pid bigint, wave bigint, gender int, is_match int, decision int, age double, age_o double, "
    "field string, career string, hometown string, income string, "
    + ", ".join(f"{name} double" for name in (*INTERESTS, *RATINGS, *FOLLOW_UPS)),
)
