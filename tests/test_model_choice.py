"""Models on row documents, where the words made up for the test tell the outcome."""

from crashlens.plans import model_choice

WORDS = {"Unspecified": "scratch bumper", "Injured": "bruise ambulance", "Killed": "wreck highway"}


def documents(spark, repeats=20):
    rows = [
        (i * 3 + j, int(outcome == "Killed"), outcome, f"{words} street{i % 4}")
        for i in range(repeats)
        for j, (outcome, words) in enumerate(WORDS.items())
    ]
    return spark.createDataFrame(rows, "collision_id long, label int, person_injury string, text string")


def test_severity_model_tells_three_outcomes_apart(spark):
    ev = model_choice.injury_severity_model(documents(spark))
    counts = {(r[0], r[1]): r[2] for r in ev.confusion.collect()}
    assert counts == {(t, p): 4 if t == p else 0 for t in WORDS for p in WORDS}
    assert ev.accuracy.first().asDict() == {"row_count": 12, "accuracy": 1.0}
    assert {tuple(r) for r in ev.per_outcome.collect()} == {(o, 1.0, 1.0) for o in WORDS}


def test_single_outcome_is_predicted_for_all(spark):
    ev = model_choice.injury_severity_model(documents(spark, 5).where("person_injury = 'Injured'"))
    assert {(r[0], r[1]) for r in ev.confusion.where("row_count > 0").collect()} == {("Injured", "Injured")}


def test_fewest_components_win_ties(spark):
    # Ten distinct words at most: 30 components can't be had, so all there are serve.
    table = model_choice.text_component_choice(documents(spark), component_counts=(6, 30), folds=2).collect()
    assert [tuple(r) for r in table] == [(6, 60, 1.0, True), (30, 60, 1.0, False)]
