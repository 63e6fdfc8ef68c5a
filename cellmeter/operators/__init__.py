"""Storage-agnostic DataFrame transformations.

Unless an operator documents otherwise, strings are compared exactly, null keys form their own group, and
invalid values are used without cleaning.
"""
