SELECT lift, ci_low, ci_high FROM {{ab_analysis}}
