"""Data cleaning and default rate analysis for a bank's loan applications."""

from tallyloom.plans.credit.borrowers import borrower_cleaning_job, borrower_default_job
from tallyloom.plans.credit.purposes import purpose_categories, purpose_vocabulary

__all__ = [
    "borrower_cleaning_job",
    "borrower_default_job",
    "purpose_categories",
    "purpose_vocabulary",
]
