"""Safety signal statistics over the full corpus.

Unless documented otherwise, each job uses the current version of each report and counts a product
or reaction term once per report. These are screening aids: reporting rates do not prove causation.
"""
