"""DataFrame-to-DataFrame operators over laps, stops, rosters and calendars."""
