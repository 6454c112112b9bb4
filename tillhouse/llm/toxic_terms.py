"""Seed lexicon and character mappings for toxicity scoring."""

# English insults and threats, grouped by weight. A trailing * matches any suffix.
_TERMS_BY_WEIGHT = {
    1.0: (
        "asshole*",
        "bastard*",
        "bitch*",
        "cretin*",
        "dickhead*",
        "dumbass*",
        "fuck*",
        "go to hell",
        "idiot*",
        "imbecile*",
        "kill yourself",
        "moron*",
        "motherfuck*",
        "piece of shit",
        "scum",
        "scumbag*",
        "shithead*",
        "slut*",
        "wanker*",
        "whore*",
    ),
    0.9: (
        "bullshit",
        "dimwit*",
        "disgusting",
        "drop dead",
        "hate you",
        "jackass*",
        "loser",
        "losers",
        "pathetic",
        "screw you",
        "shit",
        "shitty",
        "shut up",
        "stupid",
        "worthless",
        "you suck",
    ),
    0.6: (
        "clown",
        "clowns",
        "crap",
        "creep",
        "dumb",
        "filth",
        "fool",
        "fools",
        "freak",
        "garbage",
        "jerk",
        "jerks",
        "trash",
        "ugly",
        "vermin",
    ),
}
SEED_WEIGHTS = {
    term: weight for weight, terms in _TERMS_BY_WEIGHT.items() for term in terms
}

# Allowlist of benign phrases that contain a listed term.
EXCEPTION_PHRASES = (
    "april fool*",
    "bastard file",
    "circus clown*",
    "clown fish",
    "dumb terminal*",
    "dumb waiter*",
    "freak accident*",
    "garbage bag*",
    "garbage can*",
    "garbage collect*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "loser bracket",
    "pond scum",
    "scope creep",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
    "ugly duckling",
)

# Maps each Latin letter to the digits and Cyrillic or Greek letters that resemble it in upper or
# lower case. The digit 1 can represent i or l, so all three are treated as equivalent.
HOMOGLYPHS = {
    "a": "4аα",
    "b": "8вβ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "3еε",
    "g": "9ɡ",
    "h": "нһη",
    "i": "1lıіιӏ",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "ν",
    "o": "0оο",
    "p": "рρ",
    "q": "ԛ",
    "s": "5ѕ",
    "t": "7тτ",
    "u": "υ",
    "w": "ԝω",
    "x": "хχ",
    "y": "у",
    "z": "ζ",
}

# Symbols used as letter substitutes within a word (leetspeak).
SYMBOL_LETTERS = {"@": "a", "$": "s", "!": "i"}
