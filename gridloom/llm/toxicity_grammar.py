"""A grammar for abusive clauses, composed from five small transducers over word classes.

The insult and threat transducers tag candidate attacks, the target transducer weights them by whether they target
a person, and the last two down-weight negated and reported speech. For example, "you are an idiot" has weight 2,
"an idiot" 1, "they said you are an idiot" 0.6 and "you are not an idiot" 0.3.
"""

from functools import reduce

from gridloom.llm.transducers import Arc, Transducer

# Seed words for each class in English, German, French and Spanish. Additional insults are learned from labels.
SEED_WORDS = {
    "insult": "idiot idiots moron morons imbecile cretin loser losers scum scumbag vermin bastard asshole bitch "
    "dummkopf arschloch trottel abschaum connard abruti crétin imbécile salope idiota imbécil gilipollas pendejo",
    "slight": "stupid dumb pathetic worthless disgusting estúpido",
    "curse": "fuck screw damn curse fick",
    "intensifier": "so such total complete utter absolute fucking bloody verdammter sale espèce maldito",
    "intent": "will ll shall gonna going could might werde werden vais allons voy vamos",
    "urging": "should deserve deserves solltest",
    "violence": "kill murder hurt stab shoot strangle töten umbringen tuer frapper matar",
    "person": "you u he she him her they them du ihr tu tú eres family mother father wife husband children kids",
    "speaker": "i we ich wir je nous yo",
    "victim": "dich euch te vous",
    "oneself": "yourself yourselves",
    "negator": "not no never nobody neither nor nicht kein keine nie niemals ne pas jamais nunca",
    "reporting": "said says wrote writes called claimed shouted quoted told sagte schrieb nannte dit écrit dijo llamó",
    "contrast": "but however yet aber sondern mais pero sino",
}
TRIGGERS = ("insult", "slight", "curse", "violence")
# An addressee is a person immediately after a comma, as in "no, you idiot".
ALPHABET = (
    *SEED_WORDS,
    "word",
    "addressee",
    "open_quote",
    "close_quote",
    "threat",
    "incitement",
    "attack",
)
_PERSON_SYMBOLS = ("person", "addressee", "victim")
# (cue, symbol) pairs that form an attack. Predicting self-harm is treated as a warning, and urging it as an attack.
_THREAT_PATTERNS = {
    *(("threat", "person"), ("victim", "threat")),
    *(("incitement", "person"), ("incitement", "oneself"), ("violence", "oneself")),
}

# The scope of each cue, in words.
_INTENT_REACH = 4
_SUBJECT_REACH = 5
_OBJECT_REACH = 2
_NEGATION_REACH = 4


def _update_countdown(remaining: int, reset: bool, scope: int) -> int:
    return scope if reset else max(remaining - 1, 0)


def _insult_transition(heightened: bool, symbol: str) -> Arc:
    """Tag an insult as an attack, with extra weight immediately after an insult, slight or intensifier."""
    if symbol == "insult":
        return True, "attack", 1.25 if heightened else 1.0
    return symbol in ("intensifier", "slight"), symbol, 1.0


def _threat_transition(cue: tuple[str | None, int], symbol: str) -> Arc:
    """Tag violence as a threat after an `intent` cue, or as incitement after an `urging` cue."""
    pending, remaining = cue
    if symbol == "violence" and pending:
        return (None, 0), pending, 1.0
    if symbol in ("intent", "urging"):
        return (
            ("threat" if symbol == "intent" else "incitement", _INTENT_REACH),
            symbol,
            1.0,
        )
    return (pending, remaining - 1) if remaining > 1 else (None, 0), symbol, 1.0


def _target_transition(cue: tuple[str | None, int], symbol: str) -> Arc:
    """Double an insult's weight after a person. Tag a slight, curse or threat as an attack only if it has a target."""
    last_cue, remaining = cue
    if (last_cue, symbol) in _THREAT_PATTERNS:
        return (None, 0), "attack", 3.0
    if last_cue == "curse" and symbol in ("person", "victim", "oneself"):
        return ("person", _SUBJECT_REACH), "attack", 2.0
    if symbol in _PERSON_SYMBOLS:
        return (symbol, _SUBJECT_REACH), symbol, 1.0
    if symbol in ("threat", "incitement", "violence") or (
        symbol == "curse" and last_cue not in _PERSON_SYMBOLS
    ):
        return (symbol, 1 if symbol == "curse" else _OBJECT_REACH), symbol, 1.0
    is_targeted = symbol in ("attack", "slight") and last_cue in _PERSON_SYMBOLS
    return (
        (last_cue, remaining - 1) if remaining > 1 else (None, 0),
        "attack" if is_targeted else symbol,
        2.0 if is_targeted else 1.0,
    )


def _negation_transition(denied: int, symbol: str) -> Arc:
    """Down-weight an attack within the scope of a negation. A contrast or an addressee ends the scope."""
    if symbol in ("contrast", "addressee"):
        return 0, symbol, 1.0
    weight = 0.15 if symbol == "attack" and denied else 1.0
    return (
        _update_countdown(denied, symbol == "negator", _NEGATION_REACH),
        symbol,
        weight,
    )


def _reported_speech_transition(voice: str, symbol: str) -> Arc:
    """Down-weight an attack inside quotes, or after a reporting verb that is not in the first person ("I said")."""
    if symbol == "open_quote":
        voice = "quoted"
    elif symbol == "close_quote" or (symbol, voice) == ("contrast", "reported"):
        voice = "own"
    elif (symbol, voice) == ("reporting", "own"):
        voice = "reported"
    elif voice in ("own", "first person"):
        voice = "first person" if symbol == "speaker" else "own"
    return voice, symbol, 0.3 if symbol == "attack" and voice != "own" else 1.0


def build_clause_grammar() -> Transducer:
    """Build the composed transducer. A clause's weight is the total weight of the arcs that output `attack`."""
    no_cue = (None, 0)
    rules = (
        (False, _insult_transition),
        (no_cue, _threat_transition),
        (no_cue, _target_transition),
        (0, _negation_transition),
        ("own", _reported_speech_transition),
    )
    return reduce(
        Transducer.then,
        (
            Transducer.from_rule(ALPHABET, initial_state, rule)
            for initial_state, rule in rules
        ),
    )
