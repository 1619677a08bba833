"""Monitoring for the scheduler's workflows (`dag`), runs (`dag_run`) and tasks."""
