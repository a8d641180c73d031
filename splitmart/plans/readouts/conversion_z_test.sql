SELECT control_rate, treatment_rate, lift, z_score, p_value FROM {{ab_analysis}}
