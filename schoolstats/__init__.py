"""Spark analytics for school administration data.

Enrolment roll-ups over an area tree, assessment score distributions, community
visit reports (batch and streaming), school locations, photos and integrity
checks, each written as DataFrame transformations that answer for every school
or area in one job.
"""

__version__ = "0.1.0"
