"""Reusable DataFrame operators. They take column names as arguments and know
nothing about squads or rubrics, so each one can be tested on its own."""
