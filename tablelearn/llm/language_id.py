"""Identifying the language of texts: first the language family, then the language within it."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Families of related languages by ISO 639-1 code. A language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "uralic": "et fi hu",
    "celtic": "br cy ga gd",
    "turkic": "az kk ky tk tr tt uz",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "semitic": "am ar he mt",
    "iranian": "fa ku ps tg",
    "malayic": "id jv ms su tl",
}
#: Weights of the letter sequences, which share them by hash, and lengths of the sequences.
SLOTS, LENGTHS = 1 << 15, (1, 2, 3)
#: Characters that are hashed together; no sequence goes beyond them.
READ_AT_ONCE = 1 << 20
#: How far a single document can pull a separating plane, and passes over the documents that place it.
PULL, PASSES = 10.0, 60
#: How fast a score nears 0 or 1 with the distance from the plane.
STEEPNESS = 3.0
UNDETERMINED = "und"


@lru_cache(1)
def is_letter() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def profile(text: str) -> np.ndarray:
    """How often each short sequence of letters and word ends occurs in a text, as square roots scaled to length one.

    All zeros for a text without letters.
    """
    counts = np.zeros(SLOTS)
    for start in range(0, len(text), READ_AT_ONCE):
        codes = np.frombuffer(text[start:start + READ_AT_ONCE].lower().encode("utf-32-le"), np.uint32)
        codes = np.concatenate([[0], np.where(is_letter()[codes], codes, 0), [0]]).astype(np.uint64)
        codes = codes[np.append((codes[1:] > 0) | (codes[:-1] > 0), True)]  # one word end between two words
        if len(codes) > 1:
            found = np.zeros(len(codes), np.uint64)
            for n in LENGTHS:
                found = (found[:len(codes) - n + 1] + codes[n - 1:] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
                counts += np.bincount((found >> np.uint64(49)).astype(np.int64), minlength=SLOTS)
    roots = np.sqrt(counts)
    return (roots / max(np.linalg.norm(roots), 1.0)).astype(np.float32)


def separate(profiles: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Weights of the plane with the widest margin between documents of side 1 and -1; the last weight is the constant.

    Goes through the documents in turn and sets each one's pull to its best value with all others fixed.
    """
    alike = profiles @ profiles.T + 1.0
    pull, value = np.zeros(len(side)), np.zeros(len(side))
    for _ in range(PASSES):
        for i in range(len(side)):
            best = min(max(pull[i] + (1 - side[i] * value[i]) / alike[i, i], 0.0), PULL)
            if best != pull[i]:
                value += (best - pull[i]) * side[i] * alike[i]
                pull[i] = best
    signed = (pull * side).astype(np.float32)
    return np.append(signed @ profiles, signed.sum())


@dataclass
class Choice:
    """Chooses between some options by one plane for every two of them."""
    options: list[str]
    weights: np.ndarray

    def choose(self, found: np.ndarray) -> tuple[str, float]:
        """The option that wins most against the others, and its mean share of the wins."""
        wins = np.zeros(len(self.options))
        shares = 1 / (1 + np.exp(-STEEPNESS * (self.weights[:, :-1] @ found + self.weights[:, -1])))
        for (a, b), share in zip(combinations(range(len(self.options)), 2), shares):
            wins[a] += share
            wins[b] += 1 - share
        best = int(wins.argmax())
        return self.options[best], float(wins[best] / (len(wins) - 1)) if len(wins) > 1 else 1.0


@dataclass
class LanguageModel:
    families: Choice
    languages: dict[str, Choice]

    def identify(self, text: str | None) -> tuple[str, float]:
        found = profile(text or "")
        if not found.any() or not self.languages:
            return UNDETERMINED, 0.0
        family, sure = self.families.choose(found)
        language, surer = self.languages[family].choose(found)
        return language, sure * surer


def family_of(language: str) -> str:
    code = language.lower().replace("_", "-").split("-")[0]
    return next((family for family, codes in FAMILIES.items() if code in codes.split()), language)


def fit_languages(documents: DataFrame, text_col: str = "text", lang_col: str = "lang", key_col: str = "doc_id",
                  most_documents: int = 500) -> LanguageModel:
    """Learns to tell apart the languages of the documents.

    Every two families, and every two languages of a family, get a linear support vector machine of their own; each is
    fitted in a task of its own, on at most `most_documents` documents of either side, drawn by a hash of `key_col` and
    in equal parts from a family's languages. Rows with a null text or language are left out. Without any rows, every
    text is undetermined.
    """
    usable = documents.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    # One row per language.
    languages = sorted(r[0] for r in usable.select(lang_col).distinct().collect())
    members: dict[str, list[str]] = {}
    for language in languages:
        members.setdefault(family_of(language), []).append(language)
    groups = [{family: own for family, own in sorted(members.items())},
              *({language: [language] for language in own} for _, own in sorted(members.items()))]
    machines = [(g, a, b) for g, group in enumerate(groups) for a, b in combinations(group, 2)]
    uses = [(language, i, side, -(-most_documents // len(groups[g][option])))
            for i, (g, a, b) in enumerate(machines) for side, option in ((1, a), (-1, b)) for language in groups[g][option]]

    @F.pandas_udf("slots array<int>, shares array<float>")
    def profiles(texts: pd.Series) -> pd.DataFrame:
        used = [(slots, found[slots]) for found in map(profile, texts) for slots in [np.flatnonzero(found)]]
        return pd.DataFrame(used, columns=["slots", "shares"])

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["side", "order"])
        found = np.zeros((len(rows), SLOTS), np.float32)
        for own, slots, shares in zip(found, rows.slots, rows.shares):
            own[slots] = shares
        weights = separate(found, rows.side.to_numpy(np.float64))
        return pd.DataFrame({"machine": rows.machine.iloc[:1], "weights": [weights]})

    planes = {}
    if uses:
        drawn = usable.select(F.col(lang_col).alias("language"), F.col(text_col).alias("text"),
                              F.xxhash64(key_col, text_col).alias("order"))
        place = F.row_number().over(Window.partitionBy("language").orderBy("order"))
        drawn = (drawn.withColumn("place", place).where(F.col("place") <= most_documents)
                 .select("language", "order", "place", profiles("text").alias("profile"))
                 .select("language", "order", "place", "profile.*"))
        # One row for every language and machine that it has a part in.
        wanted = documents.sparkSession.createDataFrame(uses, "language string, machine int, side int, most int")
        fitted = (drawn.join(F.broadcast(wanted), "language").where("place <= most")
                  .groupBy("machine").applyInPandas(fit, "machine int, weights array<float>"))
        planes = {r.machine: np.array(r.weights, np.float32) for r in fitted.toLocalIterator()}
    choices = [Choice(list(group), np.array([planes[i] for i, (of, _, _) in enumerate(machines) if of == g],
                                            np.float32).reshape(-1, SLOTS + 1)) for g, group in enumerate(groups)]
    return LanguageModel(choices[0], dict(zip(sorted(members), choices[1:])))


def identify_languages(rows: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Adds `lang_pred`, one of the learned languages, and `score` (0 to 1, higher: surer) to the rows.

    Only the text decides, all of it. Null texts and texts without letters get `und` and score 0. Columns with these
    names are replaced, all others and all rows stay.
    """
    @F.pandas_udf("lang_pred string, score double")
    def identified(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.identify(text) for text in texts], columns=["lang_pred", "score"])

    kept = [F.col(f"`{c}`") for c in rows.columns if c not in ("lang_pred", "score")]
    return rows.select(F.struct(*kept).alias("row"), identified(f"`{text_col}`").alias("found")).select("row.*", "found.*")
