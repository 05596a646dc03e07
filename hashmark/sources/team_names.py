"""Default team aliases, used when no manually maintained alias table has been provided."""

# Maps lowercase current, former and city names to team codes.
TEAM_CODES = {
    "arizona": "ARI",
    "arizona cardinals": "ARI",
    "atlanta": "ATL",
    "atlanta falcons": "ATL",
    "baltimore": "BAL",
    "baltimore ravens": "BAL",
    "buffalo": "BUF",
    "buffalo bills": "BUF",
    "carolina": "CAR",
    "carolina panthers": "CAR",
    "chicago": "CHI",
    "chicago bears": "CHI",
    "cincinnati": "CIN",
    "cincinnati bengals": "CIN",
    "cleveland": "CLE",
    "cleveland browns": "CLE",
    "dallas": "DAL",
    "dallas cowboys": "DAL",
    "denver": "DEN",
    "denver broncos": "DEN",
    "detroit": "DET",
    "detroit lions": "DET",
    "green bay": "GB",
    "green bay packers": "GB",
    "houston": "HOU",
    "houston texans": "HOU",
    "indianapolis": "IND",
    "indianapolis colts": "IND",
    "jacksonville": "JAX",
    "jacksonville jaguars": "JAX",
    "kansas city": "KC",
    "kansas city chiefs": "KC",
    "la chargers": "LAC",
    "la rams": "LAR",
    "las vegas": "LV",
    "las vegas raiders": "LV",
    "los angeles": "LAR",
    "los angeles chargers": "LAC",
    "los angeles rams": "LAR",
    "miami": "MIA",
    "miami dolphins": "MIA",
    "minnesota": "MIN",
    "minnesota vikings": "MIN",
    "new england": "NE",
    "new england patriots": "NE",
    "new orleans": "NO",
    "new orleans saints": "NO",
    "new york giants": "NYG",
    "new york jets": "NYJ",
    "oakland raiders": "LV",
    "philadelphia": "PHI",
    "philadelphia eagles": "PHI",
    "pittsburgh": "PIT",
    "pittsburgh steelers": "PIT",
    "san diego chargers": "LAC",
    "san francisco": "SF",
    "san francisco 49ers": "SF",
    "seattle": "SEA",
    "seattle seahawks": "SEA",
    "st. louis rams": "LAR",
    "tampa bay": "TB",
    "tampa bay buccaneers": "TB",
    "tennessee": "TEN",
    "tennessee titans": "TEN",
    "washington": "WAS",
    "washington commanders": "WAS",
    "washington football team": "WAS",
    "washington redskins": "WAS",
}
