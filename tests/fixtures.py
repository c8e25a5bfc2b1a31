"""Small hand-made racing rows (all names and values are made up for the tests)."""

LAP_COLUMNS = "year int, circuit string, team string, driverId string, LapNumber double, Stint double, Compound string, LapTime string"

# Twelve laps pinning the stint rules: fan-out counts, whole-second and truncated times, untimed
# laps, NULL stint and NULL compound groups, days and hours, a driver id containing 'raw'.
GOLDEN_LAPS = [
    (2022, "harbour", "red", "ada", 1.0, 1.0, "SOFT", "0 days 00:01:30.100000"),
    (2022, "harbour", "red", "ada", 2.0, 1.0, "SOFT", "0 days 00:01:30.201000"),
    (2022, "harbour", "red", "ada", 3.0, 2.0, "HARD", "0 days 00:01:33"),
    (2022, "harbour", "red", "ada", 4.0, 2.0, "HARD", "0 days 00:01:31.998900"),
    (2022, "harbour", "red", "ada", 5.0, 3.0, "SOFT", None),
    (2022, "harbour", "red", "bo", 1.0, 1.0, "MEDIUM", "0 days 00:01:33.500000"),
    (2022, "harbour", "red", "bo", 2.0, 1.0, None, "0 days 00:01:34.250000"),
    (2022, "harbour", "red", "bo", 3.0, 2.0, "HARD", "1 days 01:00:00.001000"),
    (2022, "harbour", "red", "bo", None, 2.0, "HARD", "0 days 00:01:40.001000"),
    (2022, "harbour", "red", "bo", 5.0, None, "HARD", "junk"),
    (2022, "harbour", "blue", "crawley", 1.0, 1.0, "SOFT", "0 days 00:01:35.750000"),
    (2023, "harbour", "blue", "ada", 1.0, 1.0, "SOFT", "0 days 00:01:29.900000"),
]

STOP_COLUMNS = "year int, circuit string, stop_idx int, driverId string, lap string, stop string, time string, duration string"
GOLDEN_STOPS = [
    (2022, "harbour", 0, "ada", "2", "1", "15:07:10", "22.418"),
    (2022, "harbour", 1, "ada", "4", "2", "15:10:41", "23.007"),
    (2022, "harbour", 2, "bo", "2", "1", "15:07:19", "1:04.250"),
    (2022, "harbour", 3, "dee", "1", "1", "15:05:55", "24.900"),
]

# (year, team, driver, Stint, Compound) -> (default mean, default count, corrected mean, corrected count)
GOLDEN_STINTS = {
    (2022, "red", "ada", 1, "SOFT"): (90.151, 4, 90.151, 2),
    (2022, "red", "ada", 2, "HARD"): (91.998, 4, 92.499, 2),
    (2022, "red", "ada", 3, "SOFT"): (None, 2, None, 1),
    (2022, "red", "bo", None, "HARD"): (None, 1, None, 1),
    (2022, "red", "bo", 1, None): (94.25, 1, 94.25, 1),
    (2022, "red", "bo", 1, "MEDIUM"): (93.5, 1, 93.5, 1),
    (2022, "red", "bo", 2, "HARD"): (45050.001, 1, 45050.001, 1),
    (2022, "blue", "crawley", 1, "SOFT"): (None, None, 95.75, 1),
    (2023, "blue", "ada", 1, "SOFT"): (None, None, 89.9, 1),
}
